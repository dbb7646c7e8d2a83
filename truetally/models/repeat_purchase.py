"""Repeat purchase propensity model.

Trains a logistic regression on customer snapshots from one horizon ago, whose outcomes are already
known, then scores the current snapshots.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.operators.frames import literal_rows
from truetally.plans.customers import customer_orders
from truetally.sources.scratch import materialize

# Age features saturate smoothly over about this many horizons. This limits the effect of the
# training snapshot's shorter history and of orders with implausibly old dates.
_LOOKBACK_HORIZONS = 2

# Rounding removes floating-point noise that depends on summation order.
_DECIMALS = 5


def score_customers(
    orders: DataFrame, as_of_date: date, horizon_days: int = 60
) -> DataFrame:
    """Score each existing customer's probability of ordering again within the horizon.

    Only orders before `as_of_date` are used to select customers and train. Later orders determine
    `ordered_again`, the label against which `score` can be evaluated.
    """
    age = F.datediff(F.lit(as_of_date), "order_timestamp")
    daily_order_counts = (
        customer_orders(orders).groupBy("customer_id", age.alias("age")).count()
    )
    age = F.col("age")
    customers = materialize(
        daily_order_counts.groupBy("customer_id")
        .agg(
            F.sum(F.when(age > 0, F.col("count"))).alias("earlier_orders"),
            _customer_snapshot(age, horizon_days).alias("now"),
            _customer_snapshot(age - horizon_days, horizon_days).alias("then"),
        )
        .filter(F.col("earlier_orders") > 0)
    )

    intercept, weights = _fit_regression(
        customers.select("then.*").filter("days > 0"), horizon_days
    )
    log_odds = (
        sum(w * x for w, x in zip(weights, _features(horizon_days), strict=True))
        + intercept
    )
    return customers.select("customer_id", "earlier_orders", "now.*").select(
        "customer_id",
        "earlier_orders",
        F.col("returned").alias("ordered_again"),
        (1 / (1 + F.exp(-log_odds))).alias("score"),
    )


def _customer_snapshot(age: Column, horizon_days: int) -> Column:
    """Aggregate a customer's order history as of age 0, along with the repeat purchase label."""
    past_age = F.when(age > 0, age)
    return F.struct(
        F.count(past_age).alias("days"),
        F.count_if(past_age <= horizon_days).alias("recent_days"),
        F.min(past_age).alias("since_last"),
        F.max(past_age).alias("since_first"),
        F.bool_or(age.between(1 - horizon_days, 0)).alias("returned"),
    )


def _features(horizon_days: int) -> list[Column]:
    """Build features from a `_customer_snapshot`. They count days, so duplicates have no effect."""
    lookback_days = _LOOKBACK_HORIZONS * horizon_days
    return [
        F.log1p("days"),
        F.log1p("recent_days"),
        (F.col("days") > 1).cast("double"),
        F.tanh(F.col("since_last") / lookback_days),
        F.tanh(F.col("since_first") / lookback_days),
    ]


def _fit_regression(
    snapshots: DataFrame, horizon_days: int
) -> tuple[float, list[float]]:
    features = _features(horizon_days)
    # Most customers share feature values, so weighted examples give the optimizer far fewer rows.
    examples = snapshots.groupBy(
        F.array(*features).alias("features"),
        F.col("returned").cast("double").alias("label"),
    ).agg(F.count("*").cast("double").alias("weight"))
    # A pseudocount of 0.5 per class keeps the fit defined for empty or single-class training data.
    prior = [([0.0] * len(features), label, 0.5) for label in (0.0, 1.0)]
    examples = examples.union(
        literal_rows(snapshots.sparkSession, prior, examples.schema)
    )

    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    model = regression.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    )
    return (
        round(model.intercept, _DECIMALS),
        model.coefficients.toArray().round(_DECIMALS).tolist(),
    )
