"""Cluster similar sets from their LSH band buckets, using only Spark built-ins.

Comparing all pairs in a bucket is quadratic in the bucket size. Instead:

1. Each member is compared with its bucket's leader, the most representative member. This clusters
   a group of near-duplicates with about one comparison per member.
2. If a bucket still contains multiple clusters, members outside its largest cluster are joined to
   members of other clusters. Two sets differ exactly where their deltas from the leader differ, so
   this join needs only those small deltas, and outputs only matching pairs (edges).

The resulting clusters are identical to those from an all-pairs comparison within each bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.llm import union_find
from truetally.llm.columns import broadcast_if_small
from truetally.sources.scratch import materialize

_SIDES = "left", "right"


def find_candidate_nodes(memberships: DataFrame) -> DataFrame:
    """Return each `node` that shares a bucket, with its shared `buckets` and a unique `rank`.

    `memberships` must be materialized and have one row per `node` and `bucket` (a long).
    Nodes with more bucket collisions are more representative of their group and get lower ranks.
    """
    bucket_sizes = materialize(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    members = (
        memberships.join(broadcast_if_small(bucket_sizes, 48), "bucket")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
        .orderBy(F.desc("company"), "node")
    )
    rank = F.monotonically_increasing_id().alias("rank")
    return materialize(members.select("node", "buckets", rank))


def cluster_by_jaccard(
    members: DataFrame,
    threshold: float,
    prefilter: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    set_steps: Sequence[Callable[[Column], Column]] = (lambda shingles: shingles,),
) -> DataFrame:
    """Return the union-find forest of members that share a bucket and meet a Jaccard `threshold`.

    Args:
        members: the materialized result of `find_candidate_nodes`, with each node's `shingles`.
        prefilter: a cheap filter on rank pairs (`left`, `right`), run before the exact comparison.
        set_steps: transformations applied in order to decode `shingles` from the compact form used
            in shuffles to an array of distinct longs.
    """

    def with_sets(pairs: DataFrame) -> DataFrame:
        joined = join_pair_columns(
            pairs, members.withColumnRenamed("shingles", "set"), "set"
        )
        # Wrap each step in a generator so it is evaluated once, however often its result is used,
        # and so a step that Spark can only interpret does not disable codegen for the next one.
        for step in set_steps:
            set_cols = [
                step(F.col(f"{side}_set")).alias(f"{side}_set") for side in _SIDES
            ]
            joined = joined.select(
                *pairs.columns, F.inline(F.array(F.struct(*set_cols)))
            )
        return joined

    memberships = members.select("rank", F.explode("buckets").alias("bucket"))
    aggregations = F.min("rank").alias("leader"), F.count("*").alias("seats")
    leaders = materialize(memberships.groupBy("bucket").agg(*aggregations))
    followers = materialize(
        memberships.join(leaders, "bucket").filter("rank != leader")
    )

    candidates = with_sets(
        prefilter(followers.select("rank", "leader").toDF(*_SIDES).distinct())
    )
    size_sum = F.size("left_set") + F.size("right_set")
    # For similar sets, the difference is much cheaper to build than the intersection.
    left_only = F.size(F.array_except("left_set", "right_set"))
    is_match = _meets_threshold(
        2 * left_only + F.size("right_set") - F.size("left_set"), size_sum, threshold
    )
    forest = union_find.union(candidates.filter(is_match).select(*_SIDES))

    unresolved = _find_multi_cluster_buckets(followers.filter("seats > 2"), forest)
    if not unresolved.isEmpty():
        leader_pairs = unresolved.select("rank", "leader").toDF(*_SIDES).distinct()
        edges = _find_cross_cluster_edges(
            unresolved, with_sets(leader_pairs), threshold
        )
        forest = union_find.union(edges.toDF(*_SIDES).distinct(), forest)
    node_pairs = join_pair_columns(
        forest.select("node", "root").toDF(*_SIDES), members, "node"
    )
    return materialize(
        node_pairs.select("left_node", "right_node").toDF("node", "root")
    )


def join_pair_columns(pairs: DataFrame, members: DataFrame, *columns: str) -> DataFrame:
    """Join `members` on the ranks `left` and `right`, adding `left_<column>` and `right_<column>`."""
    for side in _SIDES:
        side_cols = [F.col(column).alias(f"{side}_{column}") for column in columns]
        pairs = pairs.join(members.select(F.col("rank").alias(side), *side_cols), side)
    return pairs


def _symmetric_difference_size(left: str, right: str) -> Column:
    """Count the elements that are in exactly one of the two sets."""
    return F.size(left) + F.size(right) - 2 * F.size(F.array_intersect(left, right))


def _meets_threshold(distance: Column, size_sum: Column, threshold: float) -> Column:
    """Test a symmetric difference size against the Jaccard threshold, allowing for rounding."""
    return distance <= size_sum * ((1 - threshold) / (1 + threshold)) + 1e-6


def _find_multi_cluster_buckets(followers: DataFrame, forest: DataFrame) -> DataFrame:
    """Return followers in multi-cluster buckets, with their `root` and the largest cluster, `main`."""
    initial_roots = followers.select(
        "bucket", "rank", "leader", F.col("rank").alias("root")
    )
    memberships = materialize(union_find.find_roots(initial_roots, "root", forest))
    largest_clusters = (
        memberships.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("main"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    return materialize(
        memberships.join(materialize(largest_clusters.drop("classes")), "bucket")
    )


def _find_cross_cluster_edges(
    followers: DataFrame, leader_pairs: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between the clusters of similar followers that share a bucket.

    An element found in only one follower's delta distinguishes it from all of that leader's other
    followers. Counting these `private` differences prunes most pairs early, and excludes from the
    join any documents that share a bucket only because of boilerplate.
    """
    added = F.array_except("left_set", "right_set")
    removed = F.array_except("right_set", "left_set")
    deltas = leader_pairs.select(
        "left", "right", F.size("left_set"), F.concat(added, removed)
    )
    deltas = materialize(deltas.toDF("rank", "leader", "size", "delta"))
    private_counts = (
        deltas.select("leader", "rank", F.explode("delta").alias("shingle"))
        .groupBy("leader", "shingle")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("leader", "rank")
        .agg(F.count("*").alias("private"))
    )
    candidates = (
        deltas.join(private_counts, ["leader", "rank"], "left")
        .withColumn("private", F.zeroifnull("private"))
        .filter(
            _meets_threshold(
                F.col("private"), 2 * F.col("size") + F.col("private"), threshold
            )
        )
    )
    memberships = materialize(followers.join(candidates, ["leader", "rank"]))

    size_sum = F.expr("l.size + r.size")
    # The number of differences two followers share is at most the smaller non-private count.
    min_unmatched = F.abs(
        F.expr("size(l.delta) - l.private - size(r.delta) + r.private")
    )
    is_match = (
        F.expr("l.bucket = r.bucket AND (r.root = r.main OR r.root < l.root)")
        & _meets_threshold(
            F.expr("l.private + r.private") + min_unmatched, size_sum, threshold
        )
        & _meets_threshold(
            _symmetric_difference_size("l.delta", "r.delta"), size_sum, threshold
        )
    )
    outside_main = memberships.filter("root != main")
    return (
        outside_main.alias("l")
        .join(memberships.alias("r"), is_match)
        .select("l.root", "r.root")
    )
