"""Order value percentiles, product rankings and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from truetally.domain import OUTLIER_STDDEVS
from truetally.functions.calendar import month_label, month_start
from truetally.functions.metrics import sum_or_zero
from truetally.operators.medians import exact_medians
from truetally.operators.outliers import remove_upper_outliers
from truetally.operators.skew import join_skewed_lookup
from truetally.plans.channels import with_channel_name

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def top_products(orders: DataFrame, channels: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per channel and month, with ties broken by name."""
    sales = (
        with_channel_name(orders.filter(F.col("product") != ""), channels)
        .groupBy(
            "channel_name",
            month_start("order_timestamp").alias("month"),
            F.lower("product").alias("product"),
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("revenue").alias("total_revenue"),
        )
    )
    # Spark keeps only the top N rows per task and group before this window's shuffle.
    rank_window = Window.partitionBy("channel_name", "month").orderBy(
        F.desc("total_revenue"), "product"
    )
    return (
        sales.withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_n)
        .withColumn("month", month_label("month"))
        .select(
            "channel_name",
            "month",
            "product_rank",
            "product",
            "order_count",
            "total_revenue",
        )
    )


def approx_quantiles(
    orders: DataFrame,
    channels: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate percentiles of non-null order values per month and channel."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        with_channel_name(orders.filter(F.col("revenue").isNotNull()), channels)
        .groupBy(month_start("order_timestamp").alias("month"), "channel_name")
        .agg(
            F.count("*").alias("known_orders"),
            F.percentile_approx("revenue", probabilities, _PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return quantiles.select("*", by_percentile.alias("pct", "revenue")).select(
        month_label("month").alias("month"),
        "channel_name",
        "pct",
        "known_orders",
        "revenue",
    )


def product_outliers(
    orders: DataFrame, factor: int = 5, min_orders: int = 10
) -> DataFrame:
    """Find orders whose revenue exceeds `factor` times the median for their product."""
    sales = orders.filter((F.col("product") != "") & (F.col("revenue") > 0)).withColumn(
        "product_key", F.lower("product")
    )
    medians = exact_medians(sales, ["product_key"], "revenue").filter(
        F.col("n") >= min_orders
    )
    return (
        join_skewed_lookup(sales, medians, ["product_key"], "inner")
        .filter(F.col("revenue") > F.col("median") * factor)
        .select(
            "transaction_id",
            "product",
            "revenue",
            F.col("n").alias("product_orders"),
            F.col("median").alias("median_revenue"),
        )
    )


def remove_channel_outliers(
    orders: DataFrame, num_stddevs: float = OUTLIER_STDDEVS
) -> DataFrame:
    """Iteratively remove outliers per channel id, so that extreme ones do not mask smaller ones."""
    return remove_upper_outliers(
        orders, "channel_id", "revenue", num_stddevs
    ).withColumnsRenamed(
        {
            "passes": "rounds",
            "kept": "kept_orders",
            "removed": "removed_orders",
            "mean": "mean_revenue",
            "limit": "threshold",
        }
    )
