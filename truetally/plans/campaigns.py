"""Spend per campaign, keyed by channel and case-insensitive name. Whitespace is significant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.functions.metrics import total
from truetally.operators.daily_series import (
    find_consecutive_day_runs,
    geometric_adstock,
    day_window,
)
from truetally.operators.skew import with_key_totals
from truetally.plans.channels import with_channel_name
from truetally.sources.scratch import materialize

_CAMPAIGN_KEYS = ["channel_id", "campaign"]


def _daily_campaign_spend(spend: DataFrame) -> DataFrame:
    campaign = F.lower("campaign_name").alias("campaign")
    return spend.groupBy("channel_id", campaign, "spend_date").agg(
        total("net_spend").alias("day_spend"),
        F.bool_and(F.col("raw_spend") == 0).alias("paused"),
    )


def compute_adstock(spend: DataFrame, retention: float = 0.5) -> DataFrame:
    """Return daily net spend per campaign and its adstock (carryover with geometric decay)."""
    if not 0 < retention < 1:
        raise ValueError("retention must lie strictly between 0 and 1")
    adstock = geometric_adstock(
        _CAMPAIGN_KEYS, "spend_date", F.col("day_spend"), F.lit(retention)
    )
    return (
        _daily_campaign_spend(spend).drop("paused").withColumn("carried_spend", adstock)
    )


def find_spend_gaps(spend: DataFrame) -> DataFrame:
    """Find each campaign's consecutive days with no rows (`missing`) or zero spend (`zero`)."""
    gap_type = F.when(F.col("paused"), "zero")
    return find_consecutive_day_runs(
        _daily_campaign_spend(spend),
        _CAMPAIGN_KEYS,
        "spend_date",
        gap_type,
        absent="missing",
    )


def find_spend_spikes(
    spend: DataFrame,
    factor: int = 3,
    lookback_days: int = 14,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Find days when a campaign's net spend exceeds `factor` times its mean over preceding days."""
    lookback = day_window(_CAMPAIGN_KEYS, "spend_date", -lookback_days, -1)
    with_baseline = _daily_campaign_spend(spend).withColumns(
        {
            "days": F.count("*").over(lookback).cast("int"),
            "spent": F.sum("day_spend").over(lookback),
        }
    )
    baseline_days = F.col("days")
    baseline_spend = F.col("spent")
    is_spike = F.col("day_spend") * baseline_days > baseline_spend * factor
    return with_baseline.filter(
        (baseline_days >= min_baseline_days) & (baseline_spend > 0) & is_spike
    ).select(
        *_CAMPAIGN_KEYS,
        "spend_date",
        "day_spend",
        baseline_days.alias("baseline_days"),
        (baseline_spend.cast("double") / baseline_days).alias("baseline_mean"),
    )


def summarize_campaigns(spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Return each campaign's date range, raw and net spend, and share of channel net spend."""
    campaigns = materialize(
        with_channel_name(spend, channels)
        .groupBy("channel_name", F.lower("campaign_name").alias("campaign"))
        .agg(
            F.min("campaign_name").alias("campaign_name"),
            F.min("spend_date").alias("first_date"),
            F.max("spend_date").alias("last_date"),
            F.count_distinct(F.when(F.col("raw_spend") > 0, F.col("spend_date"))).alias(
                "active_days"
            ),
            total("raw_spend").alias("total_raw_spend"),
            total("net_spend").alias("total_net_spend"),
            total(F.col("raw_spend") - F.col("net_spend")).alias("raw_minus_net"),
        )
        .drop("campaign")
    )
    with_channel_total = with_key_totals(
        campaigns, ["channel_name"], {"budget": F.sum("total_net_spend")}
    )
    share = F.try_divide(
        F.col("total_net_spend").cast("double"), F.col("budget").cast("double")
    )
    return with_channel_total.withColumn("channel_share", share).drop("budget")
