"""Joins and per-key aggregates for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, and it never splits a window. These operators detect hot keys first and keep their rows
out of the shuffle. Which keys are classified as hot affects the plan but never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One task can easily handle a key with fewer rows than this. The session config overrides it.
HOT_KEY_ROWS = 20_000
HOT_KEY_ROWS_SETTING = "spark.truetally.hotKeyRows"

# Caps the number of hot keys, and therefore the rows broadcast for them. Any key beyond the cap
# holds less than 1 / MAX_HOT_KEYS of the table.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class KeySplit:
    """A DataFrame split into hot and cold keys by key frequency."""

    rows: DataFrame
    keys: Sequence[str]
    hot_hashes: Sequence[int]

    @property
    def is_hot(self) -> Column:
        """A predicate that matches hot keys in any DataFrame with the same key columns."""
        # `isin` would make one JVM call per value, and there can be thousands.
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(
            f"xxhash64({quoted_keys}) IN ({', '.join(map(str, self.hot_hashes))})"
        )

    def apply(
        self,
        cold: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Run one plan on the rows of ordinary keys and an equivalent one on those of hot keys."""
        if not self.hot_hashes:
            return cold(self.rows)
        is_hot = self.is_hot
        return cold(self.rows.filter(~is_hot)).unionByName(
            hot(self.rows.filter(is_hot))
        )


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> KeySplit:
    """Detect hot keys by sampling the key columns in a single pass."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    hot_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") >= threshold * fraction)
        .orderBy(F.desc("sampled"))
        .take(MAX_HOT_KEYS)
    )
    return KeySplit(df, keys, [row.key_hash for row in hot_keys])


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Inner, left, semi or anti join to a `lookup` of any size with at most one row per key."""
    keys = list(keys)
    if lookup.select(keys).dtypes != df.select(keys).dtypes:
        raise TypeError(f"{keys} must have the same types on both sides, to hash alike")
    split = split_hot_keys(df, keys)
    return split.apply(
        cold=lambda cold: cold.join(lookup, keys, how),
        hot=lambda hot: hot.join(F.broadcast(lookup.filter(split.is_hot)), keys, how),
    )


def with_key_totals(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row, treating null keys as equal."""

    def aggregate_over_window(cold: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys)
        return cold.withColumns(
            {name: expr.over(key_window) for name, expr in aggregates.items()}
        )

    def aggregate_and_broadcast(hot: DataFrame) -> DataFrame:
        keyed = hot.withColumn("_hot_key", F.struct(*keys))
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        key_totals = keyed.groupBy("_hot_key").agg(*agg_exprs)
        return keyed.join(F.broadcast(key_totals), "_hot_key").drop("_hot_key")

    return split_hot_keys(df, keys).apply(
        aggregate_over_window, aggregate_and_broadcast
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the count in `count_col`, distributing large counts across tasks."""
    count = F.col(count_col)
    chunk_size = F.greatest(F.ceil(F.sqrt(count)), F.lit(_MIN_COPIES_PER_CHUNK))
    remaining = F.explode(F.sequence(count, F.lit(1), -chunk_size))
    chunks = df.filter(count > 0).withColumn("_left", remaining)
    # The chunks are tiny until exploded, so AQE would coalesce them into one partition.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = chunks.repartition(num_partitions, *chunks.columns)
    copy_index = F.explode(F.sequence(F.lit(1), F.least("_left", chunk_size)))
    return repartitioned.withColumn("_copy", copy_index).drop(
        count_col, "_left", "_copy"
    )
