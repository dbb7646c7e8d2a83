"""Row-level lineage from export lines to load outcomes, to show senders what was not loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.operators.constraints import is_valid
from truetally.operators.duplicates import dedup_columns
from truetally.operators.frames import union_all
from truetally.operators.skew import with_key_totals
from truetally.plans import cleaning, exports
from truetally.schemas import FEEDS
from truetally.sources.scratch import materialize

_LINE_KEYS = "file_name", "line_no", "feed"


def trace_lines(lines: DataFrame, channel_ids: Mapping[str, int]) -> DataFrame:
    """Return each data line with its `outcome`: malformed, dropped_copy, rejected or loaded.

    Malformed and rejected lines include `reasons`. Dropped duplicates reference the retained line:
    the one with the lexicographically smallest values, with ties broken by earliest arrival.
    """
    parsed = materialize(exports.parse_lines(lines))
    malformed = exports.malformed_lines(parsed).select(
        *_LINE_KEYS,
        F.lit("malformed").alias("outcome"),
        F.col("status").alias("reasons"),
    )
    (orders, order_duplicates), (spend, spend_duplicates) = (
        _split_duplicates(parsed, feed) for feed in ("orders", "spend")
    )
    checked_dfs = [
        cleaning.check_order_versions(_with_conflict_flag(orders), channel_ids),
        cleaning.check_deduplicated_spend(spend, channel_ids),
        cleaning.check_alert_rows(
            exports.staging_rows(parsed, "alerts", *_LINE_KEYS), channel_ids
        ),
    ]
    outcome_dfs = [
        checked.select(
            *[f"raw.{name}" for name in _LINE_KEYS],
            F.when(is_valid(), "loaded").otherwise("rejected").alias("outcome"),
            F.when(~is_valid(), F.col("reasons")).alias("reasons"),
        )
        for checked in checked_dfs
    ]
    return union_all([malformed, *outcome_dfs, order_duplicates, spend_duplicates])


def _split_duplicates(parsed: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split a feed into retained lines with their fields and trace rows for dropped duplicates."""
    data_cols = FEEDS[feed].names
    staged = exports.staging_rows(parsed, feed, "received_at", *_LINE_KEYS)
    keyed = staged.withColumn(
        "_alike", F.struct(*dedup_columns(staged.select(data_cols)))
    )
    with_retained = with_key_totals(
        keyed, ["_alike"], {"kept": F.min(F.struct(*staged.columns))}
    )
    retained_exprs = "kept.file_name AS kept_file_name", "kept.line_no AS kept_line_no"
    with_retained = materialize(
        with_retained.selectExpr(*data_cols, *_LINE_KEYS, *retained_exprs)
    )

    is_retained = F.expr("file_name = kept_file_name AND line_no = kept_line_no")
    duplicates = (
        with_retained.filter(~is_retained)
        .drop(*data_cols)
        .withColumn("outcome", F.lit("dropped_copy"))
    )
    return with_retained.filter(is_retained).select(*data_cols, *_LINE_KEYS), duplicates


def _with_conflict_flag(deduplicated: DataFrame) -> DataFrame:
    keyed = deduplicated.withColumn("_key", F.lower("transaction_id"))
    with_counts = with_key_totals(keyed, ["_key"], {"_versions": F.count("_key")})
    return with_counts.select(
        *deduplicated.columns, (F.col("_versions") > 1).alias("disputed")
    )
