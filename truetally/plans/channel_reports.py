"""Revenue, spend, return on ad spend (ROAS) and cost per order (CPA) by channel.

Orders and spend are never joined at row level, where fan-out across campaigns would inflate
revenue. They are unioned and aggregated once, so only partial aggregates are shuffled. Ratios use
net spend. An order with null revenue counts as an order but adds nothing to revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.domain import PAID_CHANNEL_NAMES
from truetally.functions.calendar import month_label, month_start
from truetally.functions.metrics import (
    cost_per,
    count_or_zero,
    coalesce_zero,
    roas,
    total,
    sum_or_zero,
)
from truetally.operators.daily_series import find_consecutive_day_runs, day_window
from truetally.operators.frames import union_all
from truetally.plans.channels import sum_by_channel_name

DAILY_REVENUE_VIEW = "vw_daily_revenue_by_channel"
DAILY_SPEND_VIEW = "vw_daily_spend_by_channel"
ALL_CHANNELS = "All channels"


def daily_revenue(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Return revenue and order count per day and channel."""
    daily_totals = orders.groupBy(
        F.to_date("order_timestamp").alias("order_date"), "channel_id"
    ).agg(total("revenue").alias("total_revenue"), F.count("*").alias("order_count"))
    return sum_by_channel_name(daily_totals, channels, ["order_date"])


def daily_spend(spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Return raw and net spend per day and channel, summed across campaigns."""
    daily_totals = spend.groupBy("spend_date", "channel_id").agg(
        total("raw_spend").alias("total_raw_spend"),
        total("net_spend").alias("total_net_spend"),
    )
    return sum_by_channel_name(daily_totals, channels, ["spend_date"])


def register_daily_views(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> None:
    """Register `daily_revenue` and `daily_spend` as temporary views in the current session."""
    daily_revenue(orders, channels).createOrReplaceTempView(DAILY_REVENUE_VIEW)
    daily_spend(spend, channels).createOrReplaceTempView(DAILY_SPEND_VIEW)


def monthly_revenue(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Return revenue per channel and calendar month, sorted by channel and then month."""
    monthly_totals = orders.groupBy(
        month_start("order_timestamp").alias("day"), "channel_id"
    ).agg(total("revenue").alias("revenue"), F.count("*").alias("order_count"))
    return revenue_by_month(monthly_totals.join(channels, "channel_id"))


def revenue_by_month(daily_totals: DataFrame) -> DataFrame:
    """Compute `monthly_revenue` from the output of `daily_totals_by_channel_name`."""
    return (
        daily_totals.filter(F.col("order_count") > 0)
        .groupBy("channel_name", month_label("day").alias("month"))
        .agg(total("revenue").alias("monthly_revenue"))
        .orderBy("channel_name", "month")
    )


def union_facts(orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Union batch or streaming orders and spend for aggregation with `daily_aggregates`."""
    order_day = F.to_date("order_timestamp").alias("day")
    spend_day = F.col("spend_date").alias("day")
    return union_all(
        [
            orders.select(
                order_day, "channel_id", "revenue", F.lit(True).alias("is_order")
            ),
            spend.select(spend_day, "channel_id", "net_spend"),
        ]
    )


def daily_aggregates() -> list[Column]:
    """Return aggregate expressions for the output of `union_facts`.

    `net_spend` is null if and only if the group has no spend rows.
    """
    return [
        F.count("is_order").alias("order_count"),
        total("revenue").alias("revenue"),
        total("net_spend").alias("net_spend"),
    ]


def daily_totals_by_channel_id(orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute `daily_aggregates` per `day` and `channel_id`, including unknown channel ids."""
    return (
        union_facts(orders, spend).groupBy("day", "channel_id").agg(*daily_aggregates())
    )


def daily_totals_by_channel_name(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute `daily_aggregates` per `day` and `channel_name` for the time-series reports."""
    return roll_up_to_channel_name(daily_totals_by_channel_id(orders, spend), channels)


def roll_up_to_channel_name(
    daily_totals_by_id: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute `daily_totals_by_channel_name` from the output of `daily_totals_by_channel_id`."""
    return sum_by_channel_name(daily_totals_by_id, channels, ["day"])


def compute_daily_roas(daily_totals: DataFrame) -> DataFrame:
    """Compute ROAS for the rows of `daily_totals_by_channel_name` with both orders and spend."""
    return daily_totals.filter(
        (F.col("order_count") > 0) & F.col("net_spend").isNotNull()
    ).select(
        F.col("day").alias("order_date"),
        "channel_name",
        F.col("revenue").alias("total_revenue"),
        F.col("net_spend").alias("total_net_spend"),
        roas("revenue", "net_spend").alias("roas"),
    )


def daily_roas(orders: DataFrame, spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Return daily ROAS sorted by day and channel, excluding days missing orders or spend rows."""
    return sorted_daily_roas(daily_totals_by_channel_name(orders, spend, channels))


def sorted_daily_roas(daily_totals: DataFrame) -> DataFrame:
    """Compute `daily_roas` from the output of `daily_totals_by_channel_name`."""
    return compute_daily_roas(daily_totals).orderBy("order_date", "channel_name")


def _period_aggregates() -> list[Column]:
    return [
        count_or_zero("order_count").alias("order_count"),
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("net_spend").alias("total_spend"),
    ]


def _with_cpa_and_roas(totals: DataFrame) -> DataFrame:
    return totals.select(
        "*",
        cost_per("total_spend", "order_count").alias("cpa"),
        roas("total_revenue", "total_spend").alias("roas"),
    )


def _all_time_totals(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    totals = union_facts(orders, spend).groupBy("channel_id").agg(*daily_aggregates())
    return channels.join(totals, "channel_id", "left")


def all_time_totals_from_daily(
    daily_totals_by_id: DataFrame, channels: DataFrame
) -> DataFrame:
    """Roll up `daily_totals_by_channel_id` to all-time totals for every row of `channels`."""
    sums = [F.sum(name).alias(name) for name in ("order_count", "revenue", "net_spend")]
    return channels.join(
        daily_totals_by_id.groupBy("channel_id").agg(*sums), "channel_id", "left"
    )


def channel_performance(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return all-time orders, revenue, spend, CPA and ROAS per channel, including inactive ones."""
    return performance_from_totals(_all_time_totals(orders, spend, channels))


def performance_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `channel_performance` from the output of `all_time_totals_from_daily`."""
    metrics = totals.select(
        "channel_name",
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        coalesce_zero("revenue").alias("total_revenue"),
        coalesce_zero("net_spend").alias("total_spend"),
    )
    return _with_cpa_and_roas(metrics)


def channel_roas(orders: DataFrame, spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Return all-time revenue, spend and ROAS per channel name, combining ids that share a name."""
    return roas_by_channel(_all_time_totals(orders, spend, channels), channels)


def roas_by_channel(subtotals: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute `channel_roas` from `daily_totals_by_channel_name` or other channel subtotals."""
    grouped = union_all([subtotals, channels.select("channel_name")]).groupBy(
        "channel_name"
    )
    return _with_cpa_and_roas(grouped.agg(*_period_aggregates())).select(
        "channel_name",
        "total_revenue",
        "total_spend",
        F.col("roas").alias("overall_roas"),
    )


def kpi_totals(orders: DataFrame, spend: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the top-level KPIs. Overall ROAS is a ratio of totals and includes unpaid channels."""
    return kpis_from_totals(_all_time_totals(orders, spend, channels))


def kpis_from_totals(totals: DataFrame) -> DataFrame:
    """Compute `kpi_totals` from the output of `all_time_totals_from_daily`."""
    return _with_cpa_and_roas(totals.agg(*_period_aggregates())).select(
        "total_spend",
        "total_revenue",
        F.col("roas").alias("overall_roas"),
        F.col("order_count").alias("total_orders"),
    )


def channel_dashboard(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return `channel_performance` with a grand total row for all channels."""
    totals = _all_time_totals(orders, spend, channels)
    grand_total = totals.agg(*_period_aggregates()).withColumn(
        "channel_name", F.lit(ALL_CHANNELS)
    )
    return performance_from_totals(totals).unionByName(_with_cpa_and_roas(grand_total))


def weekly_report(daily_totals: DataFrame) -> DataFrame:
    """Roll up `daily_totals_by_channel_name` to Monday-based weeks, with week-over-week changes."""
    week_start = F.trunc("day", "week").alias("week_start")
    weekly = _with_cpa_and_roas(
        daily_totals.groupBy(week_start, "channel_name").agg(*_period_aggregates())
    )
    previous_week = day_window(["channel_name"], "week_start", -7, -7)

    def weekly_change(col_name: str) -> Column:
        return (F.col(col_name) - F.max(col_name).over(previous_week)).cast(
            weekly.schema[col_name].dataType
        )

    return weekly.withColumns(
        {
            "revenue_change": weekly_change("total_revenue"),
            "spend_change": weekly_change("total_spend"),
        }
    )


def rolling_roas(
    daily_totals: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Return revenue, spend and ROAS over trailing calendar-day windows for each day with spend."""
    metrics = {}
    for num_days in window_sizes:
        window = day_window(["channel_name"], "day", 1 - num_days, 0)
        revenue = coalesce_zero(F.sum("revenue").over(window))
        spend = coalesce_zero(F.sum("net_spend").over(window))
        metrics |= {
            f"revenue_{num_days}d": revenue,
            f"spend_{num_days}d": spend,
            f"roas_{num_days}d": roas(revenue, spend),
        }
    return (
        daily_totals.withColumns(metrics)
        .filter(F.col("net_spend").isNotNull())
        .select(F.col("day").alias("report_date"), "channel_name", *metrics)
    )


def find_missing_days(daily_totals: DataFrame) -> DataFrame:
    """Find paid-channel gaps in `daily_totals_by_channel_name`, labelled by the missing data."""
    paid_totals = daily_totals.filter(F.col("channel_name").isin(*PAID_CHANNEL_NAMES))
    gap_type = F.when(F.isnull("net_spend"), "no_spend").when(
        F.col("order_count") == 0, "no_orders"
    )
    gaps = find_consecutive_day_runs(
        paid_totals, ["channel_name"], "day", gap_type, absent="no_data"
    )
    return gaps.withColumnRenamed("kind", "gap_type")
