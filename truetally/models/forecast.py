"""Daily revenue forecast per channel, given planned spend.

    revenue = weekday factor * (level + lift * sqrt(adstock)) * share of days with revenue

The model trains on the full history with exponential time decay. The lift and weekday factors use
a long half-life. The level and the share of days with revenue use a short one to track seasonality.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.metrics import coalesce_zero
from truetally.models import demand
from truetally.operators.daily_series import day_window
from truetally.plans.channel_reports import daily_totals_by_channel_name

_ADSTOCK_RETENTION = 0.5
_LIFT_HALF_LIFE_DAYS = 182
_LEVEL_HALF_LIFE_DAYS = 28

# After this many days without spend rows, assume zero spend rather than a missing export.
_MAX_MISSING_DAYS = 3


def forecast_revenue(
    orders: DataFrame,
    spend: DataFrame,
    channels: DataFrame,
    start: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily revenue per channel from `start`, alongside any actual revenue.

    Only orders before `start` are used for training. Spend on or after `start` is used unadjusted
    as the planned spend.
    """
    # Only the forecast horizon needs a date spine. Earlier days with no data are skipped.
    forecast_date = F.explode(
        F.sequence(F.lit(start), F.lit(start + timedelta(horizon_days - 1)))
    )
    date_spine = channels.select("channel_name", forecast_date.alias("day")).distinct()
    daily_totals = date_spine.join(
        daily_totals_by_channel_name(orders, spend, channels),
        ["channel_name", "day"],
        "full",
    )

    channel_window = demand.channel_window()
    age = F.datediff(F.lit(start), "day")
    lookback_window = day_window(["channel_name"], "day", -_MAX_MISSING_DAYS, 0)
    filled_spend = F.when(
        F.count("net_spend").over(lookback_window) > 0, F.col("net_spend")
    ).otherwise(0)
    daily_totals = daily_totals.withColumns(
        {"spent": filled_spend, "retention": F.lit(_ADSTOCK_RETENTION)}
    ).withColumns(
        {
            "pressure": demand.pressure(F.col("spent")),
            "observed": F.when(age > 0, F.col("revenue")),
        }
    )

    observed = F.col("observed")
    regressor = F.col("push")
    target = F.col("demand")
    robust_weight = demand.robust_weight(
        observed, channel_window
    ) * demand.robust_weight(F.col("pressure"), channel_window)
    daily_totals = daily_totals.withColumn(
        "trust", F.when(observed.isNotNull(), robust_weight)
    )
    daily_totals = daily_totals.withColumn(
        "weight", F.col("trust") * _decay_weight(age, _LIFT_HALF_LIFE_DAYS)
    )
    daily_totals = demand.with_weekday_factor(daily_totals).withColumns(
        {"push": F.sqrt("pressure"), "demand": F.try_divide(observed, "weekday_factor")}
    )
    lift = demand.non_negative_slope(target, regressor, F.col("weight"), channel_window)
    daily_totals = daily_totals.withColumn("lifted", lift * regressor)

    level_weight = F.col("trust") * _decay_weight(age, _LEVEL_HALF_LIFE_DAYS)
    level = demand.weighted_mean(target - F.col("lifted"), level_weight, channel_window)
    revenue_day_share = _revenue_day_share(F.when(observed.isNotNull(), age))
    prediction = F.col("weekday_factor") * (level + F.col("lifted")) * revenue_day_share
    return (
        daily_totals.withColumn(
            "forecast_revenue", F.round(F.greatest(prediction, F.lit(0.0)), 2)
        )
        .filter(age.between(1 - horizon_days, 0))
        .select(
            "channel_name",
            F.col("day").alias("forecast_date"),
            coalesce_zero("revenue").alias("actual_revenue"),
            "forecast_revenue",
        )
    )


def _decay_weight(age: Column, half_life_days: int) -> Column:
    return F.pow(F.lit(0.5), age / half_life_days)


def _revenue_day_share(revenue_age: Column) -> Column:
    """Return the time-decayed share of days with revenue since the channel's first such day."""
    channel_window = demand.channel_window()
    daily_decay = 0.5 ** (1 / _LEVEL_HALF_LIFE_DAYS)
    oldest_weight = _decay_weight(
        F.max(revenue_age).over(channel_window), _LEVEL_HALF_LIFE_DAYS
    )
    total_weight = daily_decay * (1 - oldest_weight) / (1 - daily_decay)
    return (
        F.sum(_decay_weight(revenue_age, _LEVEL_HALF_LIFE_DAYS)).over(channel_window)
        / total_weight
    )
