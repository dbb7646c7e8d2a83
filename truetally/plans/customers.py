"""Customer counts, identity resolution, acquisition cost and cohort revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truetally.functions.calendar import month_label, month_start
from truetally.functions.metrics import (
    cost_per,
    count_or_zero,
    coalesce_zero,
    total,
    sum_or_zero,
)
from truetally.functions.text import normalized_id
from truetally.operators.components import connected_components
from truetally.operators.duplicates import find_duplicate_candidates
from truetally.operators.frames import union_all
from truetally.operators.skew import join_skewed_lookup, with_key_totals
from truetally.plans.channels import sum_by_channel_name, with_channel_name
from truetally.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%, in 16 KB per sketch.
_HLL_LG_CONFIG_K = 14

# Tracking this many ids keeps a count's error below 0.04% of all orders.
_MAX_TRACKED_CUSTOMERS = 10_000


def customer_orders(orders: DataFrame) -> DataFrame:
    """Normalize `customer_id` and drop orders where it is null or blank."""
    normalized = orders.withColumn("customer_id", normalized_id("customer_id"))
    return normalized.filter(F.col("customer_id") != "")


def _first_order() -> Column:
    """Return an aggregate expression for the timestamp and channel of a customer's first order."""
    return F.min(F.struct("order_timestamp", "channel_name"))


def new_customer_cost(
    orders: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute customer acquisition cost (net spend per new customer) by month and channel."""
    new_customers = (
        with_channel_name(customer_orders(orders), channels)
        .groupBy("customer_id")
        .agg(_first_order().alias("first"))
        .groupBy(
            month_start("first.order_timestamp").alias("month"), "first.channel_name"
        )
        .agg(F.count("*").alias("new_customers"))
    )
    monthly_spend = spend.groupBy(
        month_start("spend_date").alias("month"), "channel_id"
    ).agg(total("net_spend").alias("total_spend"))
    return (
        union_all(
            [new_customers, sum_by_channel_name(monthly_spend, channels, ["month"])]
        )
        .groupBy(month_label("month").alias("month"), "channel_name")
        .agg(
            count_or_zero("new_customers").alias("new_customers"),
            sum_or_zero("total_spend").alias("total_spend"),
        )
        .withColumn("cost_per_new_customer", cost_per("total_spend", "new_customers"))
    )


def cohort_revenue(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute monthly active customers and revenue per cohort (acquisition month and channel)."""
    # Pre-aggregate so that even the largest account has only one row per month in the window.
    customer_months = (
        with_channel_name(customer_orders(orders), channels)
        .groupBy("customer_id", month_start("order_timestamp").alias("month"))
        .agg(_first_order().alias("first"), F.sum("revenue").alias("revenue"))
        .withColumn("first", F.min("first").over(Window.partitionBy("customer_id")))
    )
    cohort_month = month_start("first.order_timestamp")
    offset = (
        12 * (F.year("month") - F.year(cohort_month))
        + F.month("month")
        - F.month(cohort_month)
    )
    cohort_metrics = customer_months.groupBy(
        cohort_month.alias("cohort_month"),
        "first.channel_name",
        offset.alias("month_offset"),
    ).agg(
        F.count("*").alias("active_customers"), sum_or_zero("revenue").alias("revenue")
    )

    cohort_window = Window.partitionBy("cohort_month", "channel_name").orderBy(
        "month_offset"
    )
    return cohort_metrics.select(
        month_label("cohort_month").alias("cohort_month"),
        "channel_name",
        "month_offset",
        # The whole cohort is active in its first month.
        F.first("active_customers").over(cohort_window).alias("cohort_size"),
        "active_customers",
        "revenue",
        coalesce_zero(F.sum("revenue").over(cohort_window)).alias("cumulative_revenue"),
    )


def approx_customer_counts(orders: DataFrame, channels: DataFrame) -> DataFrame:
    """Count orders and approximate distinct customers per month and channel.

    HLL sketches are built once, at the finest grain, and merged for subtotals (null keys).
    """
    sketches = (
        customer_orders(orders)
        .groupBy(month_start("order_timestamp").alias("month"), "channel_id")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return (
        sketches.join(channels, "channel_id")
        .withColumn("month", month_label("month"))
        .cube("month", "channel_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def approx_frequent_customers(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every customer with at least `min_share` of orders, and none below half that share.

    Uses a fixed-size frequent-items sketch in a single pass, avoiding a shuffle by customer id.
    """
    cutoff = 0.75 * min_share
    top_k = int(2 / min_share) + 1
    max_items_tracked = max(_MAX_TRACKED_CUSTOMERS, 10 * top_k)
    sketch = customer_orders(orders).agg(
        F.expr(f"approx_top_k(customer_id, {top_k}, {max_items_tracked})").alias("top"),
        F.count("*").alias("total_orders"),
    )
    return sketch.select(
        F.inline("top").alias("customer_id", "estimated_orders"), "total_orders"
    ).filter(F.col("estimated_orders") >= cutoff * F.col("total_orders"))


def linked_customer_ids(staged: DataFrame) -> DataFrame:
    """Group customer ids that are linked by shared transactions, directly or transitively."""
    id_pairs = (
        customer_orders(staged)
        .select(normalized_id("transaction_id").alias("transaction_id"), "customer_id")
        .filter(F.col("transaction_id") != "")
    )
    candidates = materialize(
        find_duplicate_candidates(id_pairs, ["transaction_id"]).distinct()
    )
    # Linking to each transaction's minimum customer id gives the same components as all pairs.
    shared_transactions = (
        candidates.groupBy("transaction_id")
        .agg(
            F.min("customer_id").alias("smallest"),
            F.max("customer_id").alias("largest"),
        )
        .filter(F.col("smallest") != F.col("largest"))
    )
    edges = join_skewed_lookup(
        candidates, shared_transactions, ["transaction_id"], "inner"
    )
    components = connected_components(edges.select("customer_id", "smallest"))
    members = components.toDF("customer_id", "group_id")
    return with_key_totals(members, ["group_id"], {"group_size": F.count("*")})
