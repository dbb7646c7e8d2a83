"""Shared building blocks for the revenue models: adstock and day-of-week seasonality.

All functions operate on the output of `daily_totals_by_channel_name`: one row per channel and day.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from truetally.operators.daily_series import geometric_adstock

# A value at this multiple of its channel's upper quartile is taken as 50% likely to be bad data.
_OUTLIER_FACTOR = 3


def channel_window() -> WindowSpec:
    """Return a window partitioned by channel."""
    return Window.partitionBy("channel_name")


def robust_weight(amount: Column, among: WindowSpec) -> Column:
    """Return a sample weight that is near 1 for typical amounts and tends to 0 for high outliers.

    This keeps a single bad day from dominating a fit, without clipping or dropping any value.
    """
    amount = amount.cast("double")
    threshold = _OUTLIER_FACTOR * F.percentile(F.when(amount > 0, amount), 0.75).over(
        among
    )
    return F.coalesce(1 / (1 + F.pow(F.try_divide(amount, threshold), 4)), F.lit(1.0))


def weighted_mean(
    value: Column, weight: Column, among: WindowSpec | None = None
) -> Column:
    """Return the weighted mean of non-null values, as an aggregate or over the window `among`."""
    sums = F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight))
    return F.try_divide(*[total.over(among) if among else total for total in sums])


def weighted_covariance(
    x: Column, y: Column, weight: Column, among: WindowSpec | None = None
) -> Column:
    """Return the weighted covariance. Rows with a non-null weight must have both `x` and `y`."""
    mean = partial(weighted_mean, weight=weight, among=among)
    return mean(x * y) - mean(x) * mean(y)


def non_negative_slope(
    y: Column, x: Column, weight: Column, among: WindowSpec | None = None
) -> Column:
    """Return the weighted least-squares slope, or 0 if it is negative or `x` is constant."""
    variance = weighted_covariance(x, x, weight, among)
    has_variance = variance > 1e-10 * weighted_mean(x * x, weight, among)
    slope = F.try_divide(weighted_covariance(x, y, weight, among), variance)
    return F.greatest(F.when(has_variance, slope), F.lit(0.0))


def pressure(spend: Column) -> Column:
    """Return normalized adstock: the exponentially weighted mean of spend with decay `retention`.

    Null spend is skipped, since it more likely means a missing export than zero cost.
    The result is clamped to 0 when credits exceed costs.
    """
    keys = ["channel_name", "retention"]
    retention = F.col("retention")
    adstock = geometric_adstock(keys, "day", F.coalesce(spend, F.lit(0.0)), retention)
    total_weight = geometric_adstock(
        keys, "day", spend.isNotNull().cast("int"), retention
    )
    return F.greatest(F.try_divide(adstock, total_weight), F.lit(0.0))


def with_weekday_factor(daily_totals: DataFrame) -> DataFrame:
    """Add `weekday_factor`: the weekday's weighted mean of `observed` relative to the channel's.

    The factor is shrunk towards 1 by the share of between-weekday variance attributable to noise.
    """
    window = channel_window()
    observed = F.col("observed")
    weight = F.col("weight")
    mean = partial(weighted_mean, weight=weight, among=window)
    weekday_window = Window.partitionBy("channel_name", F.weekday("day"))
    daily_totals = daily_totals.withColumns(
        {
            "_usual": weighted_mean(observed, weight, weekday_window),
            "_mean": mean(observed),
        }
    )
    weekday_mean = F.col("_usual")
    channel_mean = F.col("_mean")
    days_per_weekday = F.try_divide(F.sum(weight).over(window), 7 * mean(weight))
    noise_variance = F.try_divide(
        mean((observed - weekday_mean) ** 2), days_per_weekday
    )
    credibility = F.greatest(
        1 - F.try_divide(noise_variance, mean((weekday_mean - channel_mean) ** 2)),
        F.lit(0.0),
    )
    factor = 1 + credibility * (F.try_divide(weekday_mean, channel_mean) - 1)
    return daily_totals.withColumn(
        "weekday_factor", F.coalesce(factor, F.lit(1.0))
    ).drop("_usual", "_mean")


def fit_spend_response(daily_totals: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily revenue on net spend for each channel."""
    revenue = F.col("revenue")
    spend = F.col("net_spend")
    # Detect constant columns from the exact amounts, since a variance is subject to rounding.
    spend_varies = F.min(spend) < F.max(spend)
    revenue_varies = F.min(revenue) < F.max(revenue)
    return (
        daily_totals.dropna(subset=["revenue", "net_spend"])
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("days"),
            F.when(spend_varies, F.regr_intercept(revenue, spend)).alias(
                "baseline_revenue"
            ),
            F.when(spend_varies, F.regr_slope(revenue, spend)).alias("marginal_roas"),
            F.when(spend_varies & revenue_varies, F.regr_r2(revenue, spend)).alias(
                "r_squared"
            ),
        )
    )
