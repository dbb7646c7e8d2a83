"""Data quality checks on stored tables. Files enforce no constraints, so any check can fail."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.domain import ALERT_METRICS, MIN_VALID_TIMESTAMP, OUTLIER_STDDEVS
from truetally.functions.calendar import timestamp_ntz_literal
from truetally.functions.channels import channel_name
from truetally.functions.parsing import match_canonical_name
from truetally.operators.duplicates import (
    deduplicate_rows,
    find_duplicate_candidates,
    repeated,
)
from truetally.operators.frames import explode_matches, union_all
from truetally.operators.outliers import is_upper_outlier
from truetally.plans.channels import with_channel_name

Checks = Mapping[str, Column]


def _is_out_of_range(col_name: str, lower_bound: Column, upper_bound: Column) -> Column:
    return (F.col(col_name) < lower_bound) | (F.col(col_name) > upper_bound)


def null_checks() -> Checks:
    """Return null checks for order columns. Empty strings do not count as null."""
    return {
        "null_customer": F.isnull("customer_id"),
        "null_product": F.isnull("product"),
        "null_revenue": F.isnull("revenue"),
    }


def order_checks(as_of: datetime) -> Checks:
    """Return the failure conditions for stored orders, for use with `failed_checks`."""
    earliest = timestamp_ntz_literal(MIN_VALID_TIMESTAMP)
    latest = timestamp_ntz_literal(as_of)
    return {
        "orders_out_of_range": _is_out_of_range("order_timestamp", earliest, latest),
        "negative_revenue": F.col("revenue") < 0,
        "orphan_orders": F.isnull("channel_name"),
    }


def spend_checks(as_of: datetime) -> Checks:
    """Return the failure conditions for stored spend rows, for use with `failed_checks`."""
    earliest = F.lit(MIN_VALID_TIMESTAMP.date())
    latest = F.lit(as_of.date())
    raw, net = F.col("raw_spend"), F.col("net_spend")
    return {
        "spend_out_of_range": _is_out_of_range("spend_date", earliest, latest),
        "negative_spend": (raw < 0) | (net < 0),
        "orphan_spend": F.isnull("channel_name"),
        "zero_spend_rows": raw == 0,
        "net_exceeds_raw": net > raw,
    }


def failed_checks(facts: DataFrame, channels: DataFrame, checks: Checks) -> DataFrame:
    """Return one row per fact and failed check, labelled with `check_name`, in a single pass.

    Checks can also reference `channel_name`, which is null if the fact's channel does not exist.
    """
    cases = [(condition, F.lit(name)) for name, condition in checks.items()]
    failures = explode_matches(
        with_channel_name(facts, channels, "left"), "check_name", cases
    )
    return failures.select("check_name", *facts.columns)


def count_failures(facts: DataFrame, checks: Checks) -> DataFrame:
    """Return a single row of failure counts, with one column per check."""
    return facts.agg(
        *[F.count_if(condition).alias(name) for name, condition in checks.items()]
    )


def find_orphan_facts(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the `channel_id` of each fact with no match in the channel dimension."""
    joined = with_channel_name(facts.select("channel_id"), channels, "left")
    return joined.filter(F.isnull("channel_name")).select("channel_id")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table (`tbl`), to reconcile staged and stored data."""
    return union_all(
        df.agg(F.lit(name).alias("tbl"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def duplicate_order_keys(orders: DataFrame) -> DataFrame:
    """Return each duplicated transaction id with its row count `n`."""
    return repeated(orders.select("transaction_id"))


def duplicate_order_rows(orders: DataFrame) -> DataFrame:
    """Return one row per group of exact duplicate orders, with its row count `n`."""
    return repeated(find_duplicate_candidates(orders, ["transaction_id"]))


def duplicate_spend_rows(spend: DataFrame) -> DataFrame:
    """Find spend duplicates that only appear after casting and trimming, ignoring `spend_id`."""
    return repeated(spend.drop("spend_id"))


def revenue_outliers(
    orders: DataFrame, deviations: float = OUTLIER_STDDEVS
) -> DataFrame:
    """Return orders with revenue more than `deviations` standard deviations above the mean."""
    return orders.filter(is_upper_outlier(orders, "revenue", deviations))


def _find_unmatched_values(
    df: DataFrame, col_name: str, canonical_name: Column
) -> DataFrame:
    unmatched = df.filter(F.col(col_name).isNotNull() & canonical_name.isNull())
    return deduplicate_rows(unmatched.select(col_name), sift=False).select(col_name)


def unknown_channels(staged_orders: DataFrame) -> DataFrame:
    """Return the distinct channel values that the order load cannot map to a known channel."""
    return _find_unmatched_values(staged_orders, "channel", channel_name("channel"))


def unknown_metrics(alerts: DataFrame) -> DataFrame:
    """Return the distinct metric names that match none of `ALERT_METRICS`."""
    return _find_unmatched_values(
        alerts, "metric", match_canonical_name("metric", ALERT_METRICS)
    )
