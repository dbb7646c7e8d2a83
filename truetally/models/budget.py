"""Ad budget allocation across paid channels.

A grid search selects the response curve that best fits each channel's history:

    daily revenue = baseline + lift * pressure ** elasticity

`pressure` is the normalized adstock, `retention` is its daily carryover rate, and an `elasticity`
below 1 models diminishing returns. The curves are observational rather than causal, so
recommendations stay close to the current allocation, and closer still when the fit is poor.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.domain import PAID_CHANNEL_NAMES
from truetally.functions.metrics import sum_or_zero
from truetally.models import demand
from truetally.operators.daily_series import day_window
from truetally.operators.frames import union_all
from truetally.schemas import MONEY_TOTAL
from truetally.sources.scratch import materialize

RETENTION_RATES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
ELASTICITIES = (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

_HALF_LIFE_DAYS = 365

# Adstock before a channel's first recorded spend is unknown, so its first days are downweighted.
_WARMUP_DAYS = 10

_BUDGET_STEPS = 1000


def fit_response_curves(
    daily_totals: DataFrame,
    cutoff_date: date,
    recent_days: int = 28,
    channels: DataFrame | None = None,
) -> DataFrame:
    """Fit the best response curve per paid channel, using days with both revenue and spend.

    `daily_totals` is the output of `daily_totals_by_channel_name`. `daily_spend` is the channel's
    actual net spend per day over the `recent_days` ending on the last day any paid channel had both
    spend and revenue. `holdout_gain` is the out-of-sample R-squared when those days are held out.
    A paid channel with no training data, or one that appears only in `channels`, gets a flat curve.
    """
    is_paid = F.col("channel_name").isin(*PAID_CHANNEL_NAMES)
    paid_days = materialize(daily_totals.filter(is_paid & (F.col("day") < cutoff_date)))
    spend_date = F.when(F.isnotnull("net_spend"), F.col("day"))
    latest_date = F.coalesce(
        F.max(F.when(F.isnotnull("revenue"), spend_date)), F.max(spend_date)
    )
    paid_days = paid_days.withColumn(
        "age",
        F.datediff(F.lit(paid_days.agg(latest_date).first()[0] or cutoff_date), "day"),
    )
    is_recent = F.col("age") < recent_days

    extra_channels = (
        [] if channels is None else [channels.filter(is_paid).select("channel_name")]
    )
    recent_spend = sum_or_zero(F.when(is_recent, F.col("net_spend"))).cast("double")
    spend_rates = union_all([paid_days, *extra_channels]).groupBy("channel_name")
    spend_rates = spend_rates.agg((recent_spend / recent_days).alias("daily_spend"))
    curves = spend_rates.join(
        _select_best_fits(_build_candidate_features(paid_days), is_recent),
        "channel_name",
        "left",
    )
    return curves.fillna(
        {"days": 0, "r_squared": 0, "lift": 0, "baseline": 0, "elasticity": 1}
    )


def _build_candidate_features(paid_days: DataFrame) -> DataFrame:
    """Build the regressor `push`, target `demand` and `weight` per usable day and candidate curve."""
    channel_window = demand.channel_window()
    revenue = F.col("revenue")
    spend = F.col("net_spend")
    first_spend_date = F.min(F.when(spend.isNotNull(), F.col("day"))).over(
        channel_window
    )
    warmup_weight = 1 - F.exp(
        -(((F.datediff("day", first_spend_date) + 1) / _WARMUP_DAYS) ** 4)
    )
    recency_weight = F.pow(F.lit(0.5), F.col("age") / _HALF_LIFE_DAYS)
    # A spend outlier also makes the adstock of the following days unreliable.
    min_spend_weight = F.min("spend_trust").over(
        day_window(["channel_name"], "day", -_WARMUP_DAYS, 0)
    )
    weight = (
        warmup_weight
        * recency_weight
        * min_spend_weight
        * demand.robust_weight(revenue, channel_window)
    )
    is_usable = revenue.isNotNull() & spend.isNotNull()
    history = paid_days.withColumn(
        "spend_trust", demand.robust_weight(spend, channel_window)
    ).withColumns(
        {"observed": F.when(is_usable, revenue), "weight": F.when(is_usable, weight)}
    )
    return (
        demand.with_weekday_factor(history)
        .withColumn("demand", F.try_divide("observed", "weekday_factor"))
        .withColumn("retention", F.explode(F.lit(list(RETENTION_RATES))))
        .withColumn("pressure", demand.pressure(spend))
        .filter(F.isnotnull("demand"))
        .withColumn("elasticity", F.explode(F.lit(list(ELASTICITIES))))
        .withColumn("push", F.pow("pressure", "elasticity"))
    )


def _select_best_fits(candidates: DataFrame, is_holdout: Column) -> DataFrame:
    y = F.col("demand")
    x = F.col("push")
    weight = F.col("weight")

    def weighted_moments(weights: Column) -> Column:
        return F.struct(
            demand.weighted_mean(x, weights).alias("x"),
            demand.weighted_mean(y, weights).alias("y"),
            demand.weighted_covariance(x, x, weights).alias("xx"),
            demand.weighted_covariance(x, y, weights).alias("xy"),
            demand.weighted_covariance(y, y, weights).alias("yy"),
            demand.non_negative_slope(y, x, weights).alias("slope"),
        )

    curve_keys = ["channel_name", "retention", "elasticity"]
    fits = candidates.groupBy(curve_keys).agg(
        F.count("*").alias("days"),
        weighted_moments(weight).alias("whole"),
        weighted_moments(F.when(~is_holdout, weight)).alias("seen"),
        weighted_moments(F.when(is_holdout, weight)).alias("unseen"),
    )
    full_moments = F.col("whole")
    fits = fits.select(
        *curve_keys,
        "days",
        F.zeroifnull(_out_of_sample_r2(full_moments, full_moments)).alias("r_squared"),
        full_moments.slope.alias("lift"),
        (full_moments.y - full_moments.slope * full_moments.x).alias("baseline"),
        _out_of_sample_r2(F.col("seen"), F.col("unseen")).alias("holdout_gain"),
    )
    rank_window = demand.channel_window().orderBy(
        F.round("r_squared", 9).desc(), *curve_keys
    )
    ranked = fits.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter("place = 1").drop("place")


def _out_of_sample_r2(train: Column, test: Column) -> Column:
    """Return the test R-squared of the fitted line, relative to predicting the training mean."""

    def mean_squared_error(slope: Column) -> Column:
        bias = test.y - train.y - slope * (test.x - train.x)
        return bias * bias + test.yy - slope * (2 * test.xy - slope * test.xx)

    return 1 - F.try_divide(
        mean_squared_error(train.slope), mean_squared_error(F.lit(0.0))
    )


def recommend_budget(
    curves: DataFrame,
    budget: Decimal | None = None,
    horizon_days: int = 28,
    max_shift: float = 0.5,
) -> DataFrame:
    """Allocate a budget across channels to maximize predicted revenue over the horizon.

    Returns one row per channel. Channels with no current spend are allocated nothing. If no
    channel has current spend, an explicit budget is split evenly.

    Args:
        budget: the total to allocate; defaults to the current daily spend over the horizon.
        max_shift: the maximum relative change in a channel's budget share, given a perfect fit.
            It is scaled by the lowest `r_squared` among the channels with current spend.
    """
    curves = materialize(curves)
    has_spend = F.col("daily_spend") > 0
    summary = curves.filter(has_spend).agg(F.sum("daily_spend"), F.min("r_squared"))
    total_daily_spend, min_r_squared = summary.first()
    total_daily_spend = total_daily_spend or 0.0
    shift = max_shift * round(min_r_squared or 0.0, 4)
    daily_budget = total_daily_spend if budget is None else float(budget) / horizon_days
    step_size = daily_budget * shift / _BUDGET_STEPS
    current_spend = F.greatest("daily_spend", F.lit(0.0))
    share = (
        current_spend / total_daily_spend
        if total_daily_spend
        else F.lit(1 / max(curves.count(), 1))
    )
    min_spend = share * daily_budget * (1 - shift)

    # Start each channel at its minimum spend. The curves are concave, so greedily allocating each
    # increment to the channel with the highest marginal ROAS is optimal.
    max_steps = F.ceil(share * 2 * _BUDGET_STEPS)
    candidate_steps = curves.filter(has_spend).withColumn(
        "step_no", F.explode(F.sequence(F.lit(1), max_steps))
    )
    step_roas = _marginal_roas(min_spend + (F.col("step_no") - 0.5) * step_size)
    allocated_steps = (
        candidate_steps.orderBy(
            step_roas.desc(), F.col("step_no") / max_steps, "channel_name"
        )
        .limit(_BUDGET_STEPS)
        .groupBy("channel_name")
        .agg(F.count("*").alias("steps"))
    )

    def scale_to_horizon(daily_amount: Column) -> Column:
        return (daily_amount * horizon_days).cast(MONEY_TOTAL)

    recommended_spend = min_spend + F.coalesce("steps", F.lit(0)) * step_size
    return curves.join(allocated_steps, "channel_name", "left").select(
        "channel_name",
        "days",
        "retention",
        "elasticity",
        F.round("r_squared", 4).alias("r_squared"),
        F.round("holdout_gain", 4).alias("holdout_gain"),
        scale_to_horizon(F.col("daily_spend")).alias("current_budget"),
        scale_to_horizon(recommended_spend).alias("recommended_budget"),
        scale_to_horizon(_predicted_revenue(current_spend)).alias(
            "current_expected_revenue"
        ),
        scale_to_horizon(_predicted_revenue(recommended_spend)).alias(
            "recommended_expected_revenue"
        ),
        F.round(_marginal_roas(recommended_spend), 4).alias("marginal_roas"),
    )


def _predicted_revenue(daily_spend: Column) -> Column:
    return F.col("baseline") + F.col("lift") * F.pow(daily_spend, "elasticity")


def _marginal_roas(daily_spend: Column) -> Column:
    return (
        F.col("lift")
        * F.col("elasticity")
        * F.pow(daily_spend, F.col("elasticity") - 1)
    )
