"""Reconcile staged rows with their load outcomes and find recoverable rejected orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.channels import channel_name
from truetally.functions.metrics import sum_or_zero
from truetally.functions.text import strip_white_space
from truetally.operators.constraints import rejected
from truetally.operators.duplicates import deduplicate_rows, find_duplicate_candidates
from truetally.plans.channels import standard_channel_ids
from truetally.plans.cleaning import (
    check_deduplicated_spend,
    check_order_versions,
    check_orders,
    deduplicate_orders,
)
from truetally.schemas import STAGING_ORDERS, STAGING_SPEND
from truetally.sources.scratch import materialize

# Format-only fixes, as (pattern, replacement) pairs per staging column: drop zero seconds,
# convert ISO dates to day-first, replace underscores with spaces, and strip dollar markers.
_REPAIRS = {
    "order_timestamp": [
        (r"(:[0-9]{2}):00\z", "$1"),
        (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]", "$3/$2/$1 "),
    ],
    "channel": [("_", " ")],
    "revenue": [(r"\A\$", ""), (r" USD\z", "")],
}


def revenue_bridge(staged: DataFrame) -> DataFrame:
    """Reconcile staged order counts and revenue by outcome: duplicate, rejected or loaded."""
    checked = check_order_versions(deduplicate_orders(staged))
    return _summarize_by_outcome(checked, channel_name("raw.channel"), "revenue")


def spend_bridge(staged: DataFrame) -> DataFrame:
    """Reconcile staged spend row counts and net spend by outcome: duplicate, rejected or loaded."""
    checked = check_deduplicated_spend(
        deduplicate_rows(staged.select(STAGING_SPEND.names))
    )
    return _summarize_by_outcome(
        checked, channel_name(F.translate("raw.channel", "_", " ")), "net_spend"
    )


def _summarize_by_outcome(
    checked: DataFrame, channel: Column, amount_col: str
) -> DataFrame:
    """Aggregate row counts and amounts by channel and outcome. `checked` must have `raw.copies`."""
    load_status = F.when(F.col("reasons") == "", "loaded").otherwise("rejected")
    retained_outcome = F.struct(
        load_status.alias("outcome"), F.lit(1).cast("long").alias("rows")
    )
    duplicate_outcome = F.struct(
        F.lit("dropped_copy").alias("outcome"), (F.col("raw.copies") - 1).alias("rows")
    )
    # Duplicates differ at most in case, so they share the retained row's channel and amount.
    outcomes = checked.select(
        F.coalesce(channel, F.lit("Unknown")).alias("channel_name"),
        F.col(f"typed.{amount_col}").alias("amount"),
        F.inline(F.array(retained_outcome, duplicate_outcome)),
    )
    row_count, amount = F.col("rows"), F.col("amount")
    return (
        outcomes.filter(row_count > 0)
        .groupBy("channel_name", "outcome")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(amount.isNull(), row_count).otherwise(0)).alias(
                "rows_without_amount"
            ),
            sum_or_zero(amount * row_count).alias(amount_col),
        )
    )


def conflicting_order_versions(staged: DataFrame) -> DataFrame:
    """Return transactions with conflicting versions, listing the columns that differ."""

    def has_conflict(col_name: str) -> Column:
        is_partly_null = F.count(col_name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(F.lower(col_name)) != F.max(F.lower(col_name)))

    differing_cols = [
        F.when(has_conflict(name), name) for name in STAGING_ORDERS.names[1:]
    ]
    return (
        deduplicate_orders(find_duplicate_candidates(staged, ["transaction_id"]))
        .filter("disputed")
        .groupBy(F.lower("transaction_id").alias("_key"))
        .agg(
            F.min("transaction_id").alias("transaction_id"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .drop("_key")
    )


def repairable_orders(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Return rejected orders that would load after format-only fixes, as they would be stored.

    `mended` holds the original rejection reasons. Ambiguous values are not repaired: typos, other
    currencies, month-first dates and ids with conflicting versions stay rejected.
    """
    quarantined = rejected(check_orders(staged)).withColumnRenamed("reasons", "mended")
    candidates = materialize(
        quarantined.filter(~F.col("mended").contains("duplicate_key"))
    )
    repaired = candidates.withColumns({name: _repair_column(name) for name in _REPAIRS})
    channel_ids = standard_channel_ids(channels)
    checked = check_order_versions(
        repaired.withColumn("disputed", F.lit(False)), channel_ids
    )
    return checked.filter(F.col("reasons") == "").select("typed.*", "raw.mended")


def _repair_column(col_name: str) -> Column:
    repaired = strip_white_space(col_name)
    for pattern, replacement in _REPAIRS[col_name]:
        repaired = F.regexp_replace(repaired, pattern, replacement)
    return repaired
