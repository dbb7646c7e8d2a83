"""Reconcile imported performance alerts with the fact tables, and generate alerts from facts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.metrics import cost_per, coalesce_zero, roas, total
from truetally.operators.daily_series import day_window
from truetally.operators.skew import join_skewed_lookup
from truetally.plans.channel_reports import daily_totals_by_channel_id
from truetally.plans.channels import with_channel_name
from truetally.schemas import ALERT_CONTEXT
from truetally.sources.scratch import materialize

_CHANNEL_DAY_KEYS = ["channel_id", "alert_date"]


def aggregate_daily_sales(orders: DataFrame) -> DataFrame:
    """Materialize order count and revenue per channel and day as a lookup table for alerts."""
    daily_sales = orders.groupBy(
        "channel_id", F.to_date("order_timestamp").alias("alert_date")
    ).agg(
        F.count("*").alias("orders_that_day"),
        total("revenue").alias("revenue_that_day"),
    )
    return materialize(daily_sales)


def daily_sales_from_totals(daily_totals_by_id: DataFrame) -> DataFrame:
    """Derive the revenue of `aggregate_daily_sales` from stored `daily_totals_by_channel_id`."""
    return daily_totals_by_id.selectExpr(
        "channel_id", "day AS alert_date", "revenue AS revenue_that_day"
    )


def _join_daily_metrics(
    alerts: DataFrame, daily_sales: DataFrame, channels: DataFrame
) -> DataFrame:
    return with_channel_name(
        join_skewed_lookup(alerts, daily_sales, _CHANNEL_DAY_KEYS, "left"), channels
    )


def revenue_context(
    alerts: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return alerts sorted by date, with the channel's actual revenue on each alert date."""
    return revenue_context_from_daily_sales(
        alerts, aggregate_daily_sales(orders), channels
    )


def revenue_context_from_daily_sales(
    alerts: DataFrame, daily_sales: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute `revenue_context` from the output of `aggregate_daily_sales`."""
    return (
        _join_daily_metrics(alerts, daily_sales, channels)
        # Including the id in the sort key lets a skewed date span several partitions.
        .orderBy("alert_date", "alert_id").select(
            "alert_date",
            "channel_name",
            "metric",
            "current_period_value",
            "comparison_period_value",
            "revenue_that_day",
        )
    )


def enrich_with_daily_sales(
    alerts: DataFrame, daily_sales: DataFrame, channels: DataFrame
) -> DataFrame:
    """Add each alert's reported relative change and its `aggregate_daily_sales` metrics."""
    comparison_value = F.col("comparison_period_value")
    change = (F.col("current_period_value") - comparison_value).cast("double")
    enriched = _join_daily_metrics(alerts, daily_sales, channels).withColumns(
        {
            "relative_change": F.try_divide(change, comparison_value.cast("double")),
            "orders_that_day": F.coalesce("orders_that_day", F.lit(0)),
        }
    )
    return enriched.select(ALERT_CONTEXT.names)


def verify_against_facts(
    alerts: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    tolerance: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Verify each ROAS and CPA alert against the value recomputed from the fact tables.

    An alert is confirmed if its error relative to the recomputed value is at most `tolerance`.
    """
    daily_metrics = materialize(
        daily_totals_by_channel_id(orders, spend)
        .withColumnRenamed("day", "alert_date")
        .select(
            *_CHANNEL_DAY_KEYS,
            roas("revenue", "net_spend").alias("roas"),
            cost_per("net_spend", "order_count").alias("cpa"),
        )
    )
    metric = F.lower("metric")
    recomputed = F.when(metric == "roas", F.col("roas")).when(
        metric == "cpa", F.col("cpa")
    )
    abs_error = F.abs(F.col("current_period_value") - recomputed)
    verdict = (
        F.when(recomputed.isNull(), "unverifiable")
        .when(abs_error <= F.abs(recomputed) * tolerance, "confirmed")
        .otherwise("contradicted")
    )
    return join_skewed_lookup(alerts, daily_metrics, _CHANNEL_DAY_KEYS, "left").select(
        "alert_id",
        "metric",
        "current_period_value",
        recomputed.alias("recomputed_value"),
        verdict.alias("verdict"),
    )


def generate_change_alerts(
    daily_totals: DataFrame, period_days: int = 7, min_change: Decimal = Decimal("0.25")
) -> DataFrame:
    """Generate alerts for relative period-over-period ROAS or CPA changes of `min_change` or more.

    `daily_totals` is the output of `daily_totals_by_channel_name`.
    """

    def compute_period_metrics(end_offset: int) -> dict[str, Column]:
        window = day_window(
            ["channel_name"], "day", end_offset - period_days + 1, end_offset
        )
        spend = coalesce_zero(F.sum("net_spend").over(window))
        spend = F.when(spend > 0, spend)
        return {
            "ROAS": roas(coalesce_zero(F.sum("revenue").over(window)), spend),
            "CPA": cost_per(spend, F.sum("order_count").over(window)),
        }

    current = compute_period_metrics(0)
    comparison = compute_period_metrics(-period_days)
    candidates = [
        F.struct(
            F.lit(metric).alias("metric"),
            current[metric].alias("current_period_value"),
            comparison[metric].alias("comparison_period_value"),
        )
        for metric in current
    ]
    current_value = F.col("current_period_value")
    comparison_value = F.col("comparison_period_value")
    return (
        daily_totals.withColumn("candidates", F.array(*candidates))
        .filter(F.col("net_spend").isNotNull())
        .select(
            F.col("day").alias("alert_date"), "channel_name", F.inline("candidates")
        )
        .filter(
            (comparison_value > 0)
            & (F.abs(current_value - comparison_value) >= comparison_value * min_change)
        )
    )
