"""Union-find over DataFrames using minimum-neighbour hooking and path compression.

A forest maps each `node` to its `root`, the smallest node in its component; roots have no row. Any
two hooking rounds at least halve the number of components with remaining edges, and each pointer
jump halves every path. No step collects a node's neighbours: minima are aggregated map-side, and
all joins are between materialized tables, so AQE can split the skewed partition of a hot root.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.sources.scratch import materialize


def union(pairs: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Merge the components of each node pair and return the resulting forest.

    `pairs` has two columns of the same sortable type. Duplicates, self-loops and pairs containing
    a null are ignored.
    """
    edges = _cross_component_edges(pairs.toDF("node", "root"), forest)
    while not edges.isEmpty():
        roots = _compress_paths(
            materialize(edges.groupBy("node").agg(F.min("root").alias("root")))
        )
        forest = (
            roots
            if forest is None
            else materialize(find_roots(forest, "root", roots).union(roots))
        )
        edges = _cross_component_edges(edges, roots)
    return edges if forest is None else forest


def find_roots(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root."""
    roots = forest.select(F.col("node").alias(column), F.col("root").alias("_root"))
    resolved = df.join(roots, column, "left").withColumn(
        column, F.coalesce("_root", column)
    )
    return resolved.select(df.columns)


def with_component_min(nodes: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Add `smallest`, the minimum non-null value of `column` in the component of each `node`."""
    roots = forest.select(F.col("root").alias("node"), "root").distinct()
    members = materialize(
        nodes.select("node", column).join(forest.unionByName(roots), "node")
    )
    minima = materialize(members.groupBy("root").agg(F.min(column).alias("smallest")))
    joined = nodes.join(
        members.join(minima, "root").select("node", "smallest"), "node", "left"
    )
    return joined.withColumn("smallest", F.coalesce("smallest", column))


def _cross_component_edges(edges: DataFrame, forest: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different roots, directed from larger to smaller."""
    if forest is not None:
        edges = find_roots(find_roots(edges, "node", forest), "root", forest)
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return materialize(
        edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        updated = materialize(
            find_roots(parents.withColumn("parent", F.col("root")), "root", parents)
        )
        if updated.filter(F.col("root") != F.col("parent")).isEmpty():
            return parents
        parents = updated.drop("parent")
