"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.functions.metrics import sum_or_zero
from truetally.operators.kmeans import fit_centres, nearest_centre
from truetally.plans.customers import customer_orders
from truetally.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "total_revenue")

# Rounding removes floating-point noise that depends on summation order.
_DECIMALS = 8


def segment_customers(
    orders: DataFrame, cutoff_date: date, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Return each customer's RFM metrics and `segment`, using orders before `cutoff_date`.

    Metrics are log-transformed and standardized for clustering. Segments are numbered from 0 in
    ascending order of revenue.
    """
    customers = materialize(
        customer_orders(
            orders.filter(F.col("order_timestamp") < timestamp_ntz_literal(cutoff_date))
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(cutoff_date), F.max("order_timestamp")).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )
    features = _standardize_features(customers)
    centres = fit_centres(customers, features, num_segments, seed=seed)
    centres_by_revenue = F.lit(sorted(centres, key=lambda centre: centre[::-1]))
    nearest = nearest_centre(features, centres_by_revenue.cast("array<array<double>>"))
    return customers.withColumn("segment", nearest["number"])


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed RFM metrics, or 0 for a constant metric."""
    log_metrics = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_COLUMNS
    ]
    stats = customers.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_metrics]
    ).first()
    features = []
    for value, moments in zip(log_metrics, stats, strict=True):
        mean, stddev = (round(moment or 0.0, _DECIMALS) for moment in moments)
        features.append((value - mean) / stddev if stddev else F.lit(0.0))
    return features
