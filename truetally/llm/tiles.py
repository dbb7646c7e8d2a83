"""Link members within groups of any size, with bounded task size and no row per pair.

A small group is a single tile. For a large group, a small pilot sample first identifies the core:
members guaranteed to be linked to each other (a clique), which need no pairwise comparison. The
core and the remaining members (the rim) are split into blocks, and each rim block is paired with
every block to form the tiles.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.llm.columns import broadcast_if_small
from truetally.sources.scratch import materialize

Test = Callable[[pa.Table, pa.Table], np.ndarray]

_PILOT_SAMPLE_SIZE = 32


def link_groups(
    members: DataFrame, is_linked: Test, in_core: Test, block_size: int
) -> DataFrame:
    """Return rows of a linked `node`, a `partner` and a `links` count weighted by `copies`.

    Summing `links` over a node's rows gives its weighted degree within its groups. The
    (`node`, `partner`) edges have the same connected components as the full set of links.

    Args:
        members: rows with a binary `node`, its number of `copies`, its `group`, and any columns
            that the predicates read.
        is_linked: returns the adjacency matrix between two tables of members.
        in_core: returns a mask of a table's core members, given a table of pilot members.
    """
    large_groups = materialize(
        members.groupBy("group").count().filter(F.col("count") > block_size)
    )
    single_tile = members.withColumns({"block": F.lit(0), "other": F.lit(0)})
    if large_groups.isEmpty():
        return _link_within_tiles(single_tile, is_linked)

    large_groups = broadcast_if_small(large_groups, 64)
    flagged = _mark_cores(members.join(large_groups, "group"), in_core, block_size)
    is_core = F.col("core")
    group_stats = flagged.groupBy("group").agg(
        F.ceil(F.count_if(~is_core) / block_size).alias("rim_blocks"),
        F.ceil(F.count_if(is_core) / block_size).alias("core_blocks"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, F.col("node"))).alias("partner"),
    )
    with_stats = flagged.join(
        broadcast_if_small(materialize(group_stats), 128), "group"
    )
    # Rim blocks are numbered first. Core blocks are paired only with rim blocks.
    bucket = F.expr("pmod(xxhash64(node), if(core, core_blocks, rim_blocks))")
    tiled = with_stats.filter("rim_blocks > 0").select(
        *members.columns,
        (F.expr("if(core, rim_blocks, 0)") + bucket).alias("block"),
        F.explode(
            F.expr("sequence(0, rim_blocks + if(core, 0, core_blocks) - 1)")
        ).alias("other"),
    )
    tile_links = _link_within_tiles(
        tiled.unionByName(single_tile.join(large_groups, "group", "left_anti")),
        is_linked,
    )
    return tile_links.union(
        with_stats.filter(is_core).selectExpr("node", "partner", "core_copies - copies")
    )


def _mark_cores(members: DataFrame, in_core: Test, block_size: int) -> DataFrame:
    """Add a `core` flag to each member and drop the group size column, `count`."""
    num_blocks = F.ceil(F.col("count") / block_size)
    bucketed = members.withColumns(
        {"block": F.pmod(F.xxhash64("node"), num_blocks), "pilot": F.lit(False)}
    )
    pilots = members.filter(
        F.pmod(F.xxhash64("node", "group"), F.col("count")) < _PILOT_SAMPLE_SIZE
    )
    replicated_pilots = pilots.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    block_members = bucketed.unionByName(
        replicated_pilots.withColumn("pilot", F.lit(True))
    ).drop("count")

    def add_core_flag(block: pa.Table) -> pa.Table:
        sample = block.filter(block["pilot"]).sort_by("node")
        rows = block.filter(pc.invert(block["pilot"])).drop_columns(["block", "pilot"])
        is_core = (
            in_core(rows, sample)
            if len(rows) and len(sample)
            else np.zeros(len(rows), bool)
        )
        return rows.append_column("core", pa.array(is_core))

    schema = members.drop("count").withColumn("core", F.lit(True)).schema
    return materialize(
        block_members.groupBy("group", "block").applyInArrow(add_core_flag, schema)
    )


def _link_within_tiles(tile_members: DataFrame, is_linked: Test) -> DataFrame:
    """Link members within each tile, keyed by `group` and the unordered pair (`block`, `other`)."""

    def link_tile(tile: pa.Table) -> pa.Table:
        block = tile["block"].to_numpy()
        other_block = tile["other"].to_numpy()
        left = np.flatnonzero(block <= other_block)
        right = np.flatnonzero(block >= other_block)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        if len(left) and len(right):
            adjacency[np.ix_(left, right)] = is_linked(
                tile.take(left), tile.take(right)
            )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
        linked_idx = np.flatnonzero(adjacency.any(axis=1))
        adjacency = adjacency[np.ix_(linked_idx, linked_idx)]
        nodes = tile["node"].take(linked_idx)
        degrees = adjacency @ tile["copies"].to_numpy()[linked_idx]
        return pa.table(
            {
                "node": nodes,
                "partner": nodes.take(_find_component_roots(adjacency)),
                "links": degrees,
            }
        )

    tile_key = F.sort_array(F.array("block", "other"))
    tiles = tile_members.withColumn("tile", tile_key).groupBy("group", "tile")
    return tiles.applyInArrow(link_tile, "node binary, partner binary, links long")


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component. `adjacency` must be symmetric."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
