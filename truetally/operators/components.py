"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

A chain of n nodes converges in O(log^2 n) iterations. The edge count never grows, and no node's
adjacency list is collected into a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.operators.skew import join_skewed_lookup
from truetally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node in its `component`.

    `edges` has two columns of the same type. Edges are undirected and may contain duplicates.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("parent"),
    )
    parent_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    roots = parent_edges.select(F.col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_skewed_lookup(edges, grandparents, ["parent"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed_lookup(edges, _min_parents(edges), ["node"], "inner")
    node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        node.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.select("node", F.lit(1).alias("parents")).union(
        edges.select("parent", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("ends")
    )
    return degrees.filter("parents > 0 AND ends > 1").isEmpty()
