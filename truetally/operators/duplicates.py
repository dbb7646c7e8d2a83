"""Duplicate detection and deduplication for rows and keys.

Comparison is case-insensitive and null-safe, but whitespace and accents are significant. The
variant that sorts first is kept, so results do not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truetally.operators.broadcasting import prefilter_by_hash
from truetally.operators.skew import split_hot_keys
from truetally.session import SMALL_SPLIT_SETTINGS, default_settings
from truetally.sources.scratch import materialize

# Minimum row count at which prefiltering unique rows pays off. The Spark setting overrides it.
PREFILTER_MIN_ROWS = 500_000
PREFILTER_MIN_ROWS_SETTING = "spark.truetally.siftRows"


def dedup_columns(df: DataFrame) -> list[Column]:
    """Return the columns normalized for duplicate comparison, with strings lowercased."""
    return [
        F.lower(name).alias(name) if data_type == "string" else F.col(name)
        for name, data_type in df.dtypes
    ]


def dedup_digest(df: DataFrame) -> Column:
    """Return a SHA-256 digest of the normalized row, a compact dedup key for streaming state."""
    return F.unhex(F.sha2(F.to_json(F.struct(*dedup_columns(df))), 256))


def deduplicate_rows(
    df: DataFrame, count_col: str = "copies", sift: bool = True
) -> DataFrame:
    """Keep the row that sorts first in each duplicate group, with the group size in `count_col`.

    Uses an aggregation rather than a window so duplicates are combined before the shuffle. The
    aggregation is sort-based, so a prefilter lets a large table's unique rows bypass it. Set
    `sift=False` to skip the prefilter if the input is mostly duplicates or cannot be read twice.
    """
    candidates, unique_rows = (
        split_duplicate_candidates(df, df.columns) if sift else _all_as_candidates(df)
    )
    groups = candidates.groupBy(dedup_columns(df)).agg(
        F.min(F.struct(*df.columns)).alias("_survivor"), F.count("*").alias(count_col)
    )
    return groups.select("_survivor.*", count_col).union(
        unique_rows.select("*", F.lit(1))
    )


def repeated(df: DataFrame) -> DataFrame:
    """Return each row that occurs more than once, with its occurrence count `n`."""
    return deduplicate_rows(df, "n").filter(F.col("n") > 1)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the rows that share their `keys` with another row.

    This shuffles only an eight-byte hash per row. Most keys are unique, so few full rows remain to
    be shuffled for the exact duplicate check.
    """
    candidates, _ = _split_by_key_hash(df, keys)
    return candidates


def should_prefilter(df: DataFrame) -> bool:
    """Return whether `df` is a batch table large enough to justify `find_duplicate_candidates`."""
    min_rows = int(
        df.sparkSession.conf.get(PREFILTER_MIN_ROWS_SETTING, str(PREFILTER_MIN_ROWS))
    )
    return not df.isStreaming and df.count() >= min_rows


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into duplicate candidates and unique rows. All rows of a small table are candidates."""
    return (
        _split_by_key_hash(df, keys) if should_prefilter(df) else _all_as_candidates(df)
    )


def deduplicate_and_flag_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate as in `deduplicate_rows`, then flag rows sharing a non-null key as `disputed`.

    Except for hot keys, both steps share a single shuffle by key. For a large table, only the
    duplicate candidates are shuffled.
    """
    df, unique_rows = split_duplicate_candidates(df, [key])
    columns = df.columns
    keyed_df = df.withColumn("_key", F.lower(key))

    def deduplicate_by_window(cold_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy("_key")
        # Most keys have a single row, so skip the cost of normalizing those rows.
        version = F.when(
            F.count("*").over(key_window) > 1, F.struct(*dedup_columns(df))
        )
        ordered_window = key_window.orderBy("_version", *columns)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_duplicate = F.lag("_version").over(ordered_window) == F.col("_version")
        has_conflict = F.first("_version").over(unbounded_window) != F.last(
            "_version"
        ).over(unbounded_window)
        return (
            cold_df.withColumn("_version", version)
            .withColumns({"_is_copy": is_duplicate, "_differs": has_conflict})
            .withColumn(
                "copies", F.count("*").over(Window.partitionBy("_key", "_version"))
            )
            .filter(~F.col("_is_copy").eqNullSafe(True))
            .drop("_version", "_is_copy")
        )

    def deduplicate_by_aggregation(hot_df: DataFrame) -> DataFrame:
        distinct_rows = deduplicate_rows(hot_df.select(columns), sift=False).withColumn(
            "_key", F.lower(key)
        )
        conflict_flags = distinct_rows.groupBy("_key").agg(
            (F.count("*") > 1).alias("_differs")
        )
        return distinct_rows.join(F.broadcast(conflict_flags), "_key", "left")

    deduplicated = split_hot_keys(keyed_df, ["_key"]).apply(
        deduplicate_by_window, deduplicate_by_aggregation
    )
    has_key_conflict = F.isnotnull("_key") & F.col("_differs").eqNullSafe(True)
    flagged = deduplicated.select(
        *columns, "copies", has_key_conflict.alias("disputed")
    )
    return flagged.union(unique_rows.select(*columns, F.lit(1), F.lit(False)))


def _split_by_key_hash(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    key_hash = F.xxhash64(*dedup_columns(df.select(*keys)))
    hash_counts = df.groupBy(key_hash.alias("hash")).count()
    with default_settings(df.sparkSession, SMALL_SPLIT_SETTINGS):
        duplicate_hashes = materialize(hash_counts.filter("count > 1").select("hash"))
    return prefilter_by_hash(df, key_hash, duplicate_hashes, fold=True)


def _all_as_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df, df.filter(F.lit(False))
