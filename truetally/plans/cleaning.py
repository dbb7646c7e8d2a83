"""Parse staged text into typed rows and apply validation rules.

See `operators.constraints.check` for the output of each `check_` function. Deduplication runs on
the raw text, before any cleaning, so rows that differ only in whitespace padding remain distinct.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.domain import CHANNEL_IDS
from truetally.functions.channels import channel_id, channel_name, paid_channel_name
from truetally.functions.parsing import (
    day_first_date,
    day_first_timestamp,
    iso_date,
    money,
    yes_flag,
)
from truetally.functions.text import is_blank, is_missing_or_too_long
from truetally.operators.constraints import check
from truetally.operators.duplicates import (
    deduplicate_rows,
    deduplicate_and_flag_conflicts,
)
from truetally.operators.skew import join_skewed_lookup
from truetally.schemas import (
    STAGING_ALERTS,
    STAGING_ORDERS,
    STAGING_SPEND,
    MAX_COLUMN_LENGTHS,
)
from truetally.sources.scratch import materialize


def _is_unparseable(name: str) -> Column:
    return F.col(f"typed.{name}").isNull()


def _is_missing_or_too_long(name: str) -> Column:
    return is_missing_or_too_long(f"typed.{name}", MAX_COLUMN_LENGTHS[name])


def alert_date(text: Column | str) -> Column:
    """Parse an alert date. Ad platforms use either ISO or day-first format."""
    return F.coalesce(iso_date(F.trim(text)), day_first_date(F.trim(text)))


def deduplicate_orders(staged: DataFrame) -> DataFrame:
    """Deduplicate staged orders and flag ids with conflicting versions as `disputed`."""
    return deduplicate_and_flag_conflicts(
        staged.select(STAGING_ORDERS.names), "transaction_id"
    )


def check_orders(
    staged: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Validate staged orders. Missing revenue is allowed because the order was still placed."""
    return check_order_versions(deduplicate_orders(staged).drop("copies"), channel_ids)


def check_new_orders(
    staged: DataFrame, stored: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Validate orders for an insert-only load, also rejecting existing ids (case-insensitive)."""
    key = F.lower("transaction_id")
    existing_keys = stored.select(
        key.alias("_key"), F.lit(True).alias("_taken")
    ).distinct()
    versions = materialize(deduplicate_orders(staged).withColumn("_key", key))
    has_conflict = F.col("disputed") | F.isnotnull("_taken")
    flagged = join_skewed_lookup(versions, existing_keys, ["_key"], "left").withColumn(
        "disputed", has_conflict
    )
    return check_order_versions(
        flagged.select(*STAGING_ORDERS.names, "disputed"), channel_ids
    )


def check_order_versions(
    versions: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Validate orders that already have a `disputed` flag.

    Conflicting versions of a transaction are all rejected, as the correct one cannot be determined.
    """
    return check(
        versions,
        raw=versions.drop("disputed").columns,
        typed={
            "transaction_id": F.col("transaction_id"),
            "customer_id": F.col("customer_id"),
            "order_timestamp": day_first_timestamp("order_timestamp"),
            "channel_id": channel_id(channel_name("channel"), channel_ids),
            "revenue": money(F.trim("revenue")),
            "product": F.trim("product"),
        },
        rules={
            "duplicate_key": F.col("disputed"),
            "bad_transaction_id": _is_missing_or_too_long("transaction_id"),
            "bad_customer_id": _is_missing_or_too_long("customer_id"),
            "bad_timestamp": _is_unparseable("order_timestamp"),
            "unknown_channel": _is_unparseable("channel_id"),
            "bad_revenue": _is_unparseable("revenue") & ~is_blank("revenue"),
            "bad_product": _is_missing_or_too_long("product"),
        },
    )


def check_spend(
    staged: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Deduplicate and validate staged spend. Only paid channels may have spend."""
    deduplicated = deduplicate_rows(staged.select(STAGING_SPEND.names)).drop("copies")
    return check_deduplicated_spend(deduplicated, channel_ids)


def check_deduplicated_spend(
    deduplicated: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Validate spend rows that are already deduplicated."""
    return check(
        deduplicated,
        raw=deduplicated.columns,
        typed={
            "spend_date": day_first_date(F.trim("spend_date")),
            "channel_id": channel_id(paid_channel_name("channel"), channel_ids),
            "campaign_name": F.trim("campaign_name"),
            "raw_spend": money(F.trim("raw_spend")),
            "net_spend": money(F.trim("net_spend")),
        },
        rules={
            "bad_date": _is_unparseable("spend_date"),
            "not_paid_channel": _is_unparseable("channel_id"),
            "bad_campaign": _is_missing_or_too_long("campaign_name"),
            "bad_raw_spend": _is_unparseable("raw_spend"),
            "bad_net_spend": _is_unparseable("net_spend"),
            "negative_spend": F.least("typed.raw_spend", "typed.net_spend") < 0,
        },
    )


def check_alerts(
    staged: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Validate staged alerts. Duplicates are kept because a platform may repeat an alert."""
    return check_alert_rows(staged.select(STAGING_ALERTS.names), channel_ids)


def check_alert_rows(
    staged: DataFrame, channel_ids: Mapping[str, int] = CHANNEL_IDS
) -> DataFrame:
    """Validate alerts like `check_alerts`, preserving any extra columns as raw columns."""
    return check(
        staged,
        raw=staged.columns,
        typed={
            "alert_date": alert_date("alert_date"),
            "channel_id": channel_id(channel_name("channel"), channel_ids),
            "metric": F.trim("metric"),
            "old_alert": yes_flag("old_alert"),
            "current_period_value": money(F.trim("current_period_value")),
            "comparison_period_value": money(F.trim("comparison_period_value")),
        },
        rules={
            "bad_date": _is_unparseable("alert_date"),
            "unknown_channel": _is_unparseable("channel_id"),
            "bad_metric": _is_missing_or_too_long("metric"),
            "bad_current_value": _is_unparseable("current_period_value"),
            "bad_comparison_value": _is_unparseable("comparison_period_value"),
        },
    )


def conflict_key(feed: str) -> Column:
    """Return the key shared by duplicate, conflicting or restated staged order or spend rows."""
    if feed == "orders":
        return F.struct(F.lower("transaction_id").alias("id"))
    return F.struct(
        day_first_date(F.trim("spend_date")).alias("day"),
        paid_channel_name("channel").alias("channel"),
        F.lower(F.trim("campaign_name")).alias("campaign"),
    )


CHECKS = {"orders": check_orders, "spend": check_spend, "alerts": check_alerts}
