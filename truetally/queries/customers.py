"""Customer analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from truetally.plans import customers
from truetally.queries import snippets as sql
from truetally.sources.warehouse import Warehouse

# Orders enriched with the customer's acquisition month, date and channel.
_ORDERS_WITH_ACQUISITION = f"""(
    SELECT *, first(month) OVER by_time AS won_month, first(day) OVER by_time AS won_day,
           first(channel_name) OVER by_time AS won_channel
    FROM (SELECT *, {sql.normalize_id("customer_id")} AS customer FROM {sql.ORDERS_WITH_CHANNEL})
    WHERE customer <> ''
    WINDOW by_time AS (PARTITION BY customer ORDER BY order_timestamp, channel_name)
)"""

NEW_CUSTOMER_COST_SQL = f"""
WITH won AS (
    SELECT won_month AS month, won_channel AS channel_name, count(DISTINCT customer) AS n
    FROM {_ORDERS_WITH_ACQUISITION} GROUP BY ALL
), spent AS (
    SELECT month, channel_name, sum(net_spend) AS spend FROM {sql.SPEND_WITH_CHANNEL} GROUP BY ALL
)
SELECT month, channel_name, coalesce(n, 0) AS new_customers,
       coalesce(spend, 0)::DECIMAL(20, 2) AS total_spend,
       {sql.ratio("nullif(spend, 0)", "n")} AS cost_per_new_customer
FROM won FULL JOIN spent USING (month, channel_name)
"""


def new_customer_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per new customer by month and channel. Unlike CPA, this ignores repeat orders."""
    return customers.new_customer_cost(*Warehouse(spark, data_dir).facts())


ACQUISITION_COHORT_REVENUE_SQL = f"""
WITH won AS {_ORDERS_WITH_ACQUISITION}, sizes AS (
    SELECT won_month, won_channel, count(DISTINCT customer) AS cohort_size FROM won GROUP BY ALL
), cells AS (
    SELECT won_month, won_channel, date_diff('month', won_day, day)::INT AS month_offset,
           count(DISTINCT customer) AS active_customers, {sql.total("revenue")} AS revenue
    FROM won GROUP BY ALL
)
SELECT won_month AS cohort_month, won_channel AS channel_name, month_offset, cohort_size,
       active_customers, revenue,
       (sum(revenue) OVER so_far)::DECIMAL(20, 2) AS cumulative_revenue
FROM cells JOIN sizes USING (won_month, won_channel)
WINDOW so_far AS (PARTITION BY won_month, won_channel ORDER BY month_offset)
"""


def acquisition_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and cumulative revenue per cohort (acquisition month and channel)."""
    warehouse = Warehouse(spark, data_dir)
    return customers.cohort_revenue(
        warehouse["warehouse_orders"], warehouse["channels"]
    )


LINKED_CUSTOMER_IDS_SQL = f"""
WITH RECURSIVE claims AS (
    SELECT DISTINCT {sql.normalize_id("transaction_id")} AS id,
           {sql.normalize_id("customer_id")} AS customer
    FROM staging_orders WHERE id <> '' AND customer <> ''
), links AS (
    SELECT DISTINCT one.customer, other.customer AS linked
    FROM claims AS one JOIN claims AS other USING (id) WHERE one.customer <> other.customer
), reachable AS (
    FROM links
    UNION
    SELECT reachable.customer, links.linked
    FROM reachable JOIN links ON links.customer = reachable.linked
)
SELECT customer AS customer_id, min(linked) AS group_id, count(*) AS group_size
FROM reachable GROUP BY customer
"""


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs linked by shared transactions to find merged or misassigned accounts."""
    return customers.linked_customer_ids(Warehouse(spark, data_dir)["staging_orders"])


def approx_channel_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by month and channel, with subtotals."""
    warehouse = Warehouse(spark, data_dir)
    return customers.approx_customer_counts(
        warehouse["warehouse_orders"], warehouse["channels"]
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find high-frequency customer IDs that skew per-customer averages."""
    return customers.approx_frequent_customers(
        Warehouse(spark, data_dir)["warehouse_orders"]
    )
