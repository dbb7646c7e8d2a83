"""Queries on products, order values and suspected duplicate orders."""

from pyspark.sql import DataFrame, SparkSession

from truetally.plans import double_orders, order_values
from truetally.queries import snippets as sql
from truetally.sources.warehouse import Warehouse

TOP_PRODUCTS_BY_CHANNEL_SQL = f"""
WITH sales AS (
    SELECT channel_name, month, lower(product) AS product, count(*) AS order_count,
           {sql.total("revenue")} AS total_revenue
    FROM {sql.ORDERS_WITH_CHANNEL} WHERE product <> '' GROUP BY ALL
)
SELECT channel_name, month,
       (row_number() OVER (
           PARTITION BY channel_name, month ORDER BY total_revenue DESC, product
       ))::INT AS product_rank,
       product, order_count, total_revenue
FROM sales
QUALIFY product_rank <= 10
"""


def top_products_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each channel and month."""
    tables = Warehouse(spark, data_dir)
    return order_values.top_products(tables["warehouse_orders"], tables["channels"])


PRODUCT_REVENUE_OUTLIERS_SQL = """
SELECT transaction_id, product, revenue, count(*) OVER same AS product_orders,
       median(revenue::DECIMAL(11, 3)) OVER same AS median_revenue
FROM warehouse_orders
WHERE product <> '' AND revenue > 0
WINDOW same AS (PARTITION BY lower(product))
QUALIFY product_orders >= 10 AND revenue > 5 * median_revenue
"""


def product_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose revenue exceeds five times the median for their product."""
    return order_values.product_outliers(Warehouse(spark, data_dir)["warehouse_orders"])


CLIP_REVENUE_OUTLIERS_SQL = """
WITH RECURSIVE passes AS (
    SELECT channel_id, 0 AS rounds, count(*) AS all_orders, list(revenue::DOUBLE) AS kept
    FROM warehouse_orders WHERE revenue IS NOT NULL GROUP BY channel_id
    UNION ALL
    SELECT channel_id, rounds + 1, all_orders, list_filter(kept, lambda value: value <= threshold)
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 1e-9 AS threshold FROM passes)
    WHERE list_max(kept) > threshold
)
SELECT channel_id, rounds, len(kept) AS kept_orders, all_orders - len(kept) AS removed_orders,
       list_avg(kept) AS mean_revenue, list_avg(kept) + 3 * list_stddev_pop(kept) AS threshold
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY channel_id)
"""


def clip_revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue statistics per channel ID after iterative sigma clipping converges."""
    return order_values.remove_channel_outliers(
        Warehouse(spark, data_dir)["warehouse_orders"]
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value percentiles per month and channel."""
    tables = Warehouse(spark, data_dir)
    return order_values.approx_quantiles(tables["warehouse_orders"], tables["channels"])


# Distinct orders that have a customer and a product, normalized for comparison.
CHECKOUTS = f"""(
    SELECT DISTINCT * REPLACE (
        {sql.normalize_id("transaction_id")} AS transaction_id,
        {sql.normalize_id("customer_id")} AS customer_id,
        lower(product) AS product
    )
    FROM warehouse_orders WHERE trim(customer_id, ' ') <> '' AND product IS NOT NULL
)"""

SUSPECTED_DOUBLE_ORDERS_SQL = f"""
SELECT * EXCLUDE (gap), floor(epoch(gap))::BIGINT AS gap_seconds
FROM (
    SELECT *, lag(transaction_id) OVER alike AS previous_transaction_id,
           order_timestamp - lag(order_timestamp) OVER alike AS gap
    FROM {CHECKOUTS}
    WHERE revenue IS NOT NULL
    WINDOW alike AS (
        PARTITION BY customer_id, channel_id, product, revenue
        ORDER BY order_timestamp, transaction_id
    )
)
WHERE previous_transaction_id <> transaction_id AND gap <= INTERVAL 10 MINUTE
"""


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that duplicate the previous order within ten minutes under a different ID."""
    return double_orders.find_suspected_duplicates(
        Warehouse(spark, data_dir)["warehouse_orders"]
    )
