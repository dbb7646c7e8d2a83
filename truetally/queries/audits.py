"""Queries that run warehouse audit checks, individually or as a full suite."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truetally.jobs import audit, build
from truetally.plans import audits
from truetally.queries import snippets as sql
from truetally.queries.defaults import AS_OF, open_warehouses
from truetally.schemas import FEEDS
from truetally.sources.warehouse import Warehouse

ROW_COUNT_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS tbl, count(*) AS row_count FROM {table}"
    for feed in FEEDS
    for label, table in [
        (f"staging_{feed}", f"staging_{feed}"),
        (feed, f"warehouse_{feed}"),
    ]
)


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging table and its warehouse table."""
    tables = Warehouse(spark, data_dir)
    return build.reconcile(tables, tables)


NULL_PROFILE_SQL = """
SELECT count(*) - count(customer_id) AS null_customer, count(*) - count(product) AS null_product,
       count(*) - count(revenue) AS null_revenue
FROM warehouse_orders
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null `customer_id`, `product` and `revenue` values in stored orders."""
    orders = Warehouse(spark, data_dir)["warehouse_orders"]
    return audits.count_failures(orders, audits.null_checks())


ORDERS_OUT_OF_RANGE_SQL = f"""
FROM warehouse_orders WHERE order_timestamp NOT BETWEEN '2020-01-01' AND {sql.NOW}
"""


def orders_out_of_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stored orders dated before the business start date or after the as-of time."""
    orders = Warehouse(spark, data_dir)["warehouse_orders"]
    return orders.filter(audits.order_checks(as_of)["orders_out_of_range"])


NEGATIVE_REVENUE_SQL = "FROM warehouse_orders WHERE revenue < 0"


def negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders with negative revenue."""
    orders = Warehouse(spark, data_dir)["warehouse_orders"]
    return orders.filter(audits.order_checks(AS_OF)["negative_revenue"])


SPEND_OUT_OF_RANGE_SQL = f"""
FROM warehouse_spend WHERE spend_date NOT BETWEEN '2020-01-01' AND {sql.NOW}::DATE
"""


def spend_out_of_range(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stored spend rows dated before the business start date or after the as-of date."""
    spend = Warehouse(spark, data_dir)["warehouse_spend"]
    return spend.filter(audits.spend_checks(as_of)["spend_out_of_range"])


NEGATIVE_SPEND_SQL = "FROM warehouse_spend WHERE least(raw_spend, net_spend) < 0"


def negative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored spend rows with negative raw or net spend."""
    spend = Warehouse(spark, data_dir)["warehouse_spend"]
    return spend.filter(audits.spend_checks(AS_OF)["negative_spend"])


NET_EXCEEDS_RAW_SQL = "FROM warehouse_spend WHERE net_spend > raw_spend"


def net_exceeds_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored spend rows where net spend (after credits) exceeds raw spend."""
    spend = Warehouse(spark, data_dir)["warehouse_spend"]
    return spend.filter(audits.spend_checks(AS_OF)["net_exceeds_raw"])


_ZERO_SPEND = "FROM warehouse_spend WHERE raw_spend = 0"
ZERO_SPEND_COUNT_SQL = f"SELECT count(*) AS zero_spend_rows {_ZERO_SPEND}"


def zero_spend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored spend rows with zero raw spend."""
    check = {"zero_spend_rows": audits.spend_checks(AS_OF)["zero_spend_rows"]}
    return audits.count_failures(Warehouse(spark, data_dir)["warehouse_spend"], check)


_ORPHAN_ORDERS = "FROM warehouse_orders ANTI JOIN channels USING (channel_id)"
ORPHAN_ORDERS_SQL = f"SELECT channel_id {_ORPHAN_ORDERS}"


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel id of each stored order with no match in `channels`."""
    tables = Warehouse(spark, data_dir)
    return audits.find_orphan_facts(tables["warehouse_orders"], tables["channels"])


_ORPHAN_SPEND = "FROM warehouse_spend ANTI JOIN channels USING (channel_id)"
ORPHAN_SPEND_SQL = f"SELECT channel_id {_ORPHAN_SPEND}"


def orphan_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel id of each stored spend row with no match in `channels`."""
    tables = Warehouse(spark, data_dir)
    return audits.find_orphan_facts(tables["warehouse_spend"], tables["channels"])


DUPLICATE_ORDER_KEYS_SQL = """
SELECT min(transaction_id) AS transaction_id, count(*) AS n
FROM warehouse_orders AS orders GROUP BY lower(orders.transaction_id) HAVING n > 1
"""


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key violations in stored orders, with the row count for each key."""
    return audits.duplicate_order_keys(Warehouse(spark, data_dir)["warehouse_orders"])


DUPLICATE_ORDER_ROWS_SQL = """
SELECT *, count(*) OVER equal AS n
FROM warehouse_orders
WINDOW equal AS (
    PARTITION BY lower(transaction_id), lower(customer_id), order_timestamp, channel_id, revenue,
                 lower(product)
)
QUALIFY n > 1 AND row_number() OVER (equal ORDER BY transaction_id, customer_id, product) = 1
"""


def duplicate_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full-row duplicates in stored orders, which inflate every revenue report."""
    return audits.duplicate_order_rows(Warehouse(spark, data_dir)["warehouse_orders"])


DUPLICATE_SPEND_ROWS_SQL = """
SELECT spend_date, channel_id, min(campaign_name) AS campaign_name, raw_spend, net_spend,
       count(*) AS n
FROM warehouse_spend AS spend
GROUP BY spend_date, channel_id, lower(spend.campaign_name), raw_spend, net_spend
HAVING n > 1
"""


def duplicate_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend rows duplicated under different ids, which cause ROAS to be understated."""
    return audits.duplicate_spend_rows(Warehouse(spark, data_dir)["warehouse_spend"])


REVENUE_OUTLIERS_SQL = """
FROM warehouse_orders QUALIFY revenue > avg(revenue) OVER () + 3 * stddev_pop(revenue) OVER ()
"""


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored orders more than three population standard deviations above mean revenue."""
    return audits.revenue_outliers(Warehouse(spark, data_dir)["warehouse_orders"])


UNKNOWN_CHANNELS_SQL = f"""
SELECT min(channel) AS channel FROM staging_orders AS staged
WHERE staged.channel IS NOT NULL AND {sql.channel_name("staged.channel")} IS NULL
GROUP BY lower(staged.channel)
"""


def unknown_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unrecognized raw channel values that will cause staged orders to be rejected."""
    return audits.unknown_channels(Warehouse(spark, data_dir)["staging_orders"])


UNKNOWN_METRICS_SQL = """
SELECT min(metric) AS metric FROM warehouse_alerts AS alerts
WHERE lower(alerts.metric) NOT IN ('roas', 'cpa', 'ctr', 'conversion rate')
GROUP BY lower(alerts.metric)
"""


def unknown_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stored alerts were raised on besides ROAS, CPA, CTR and Conversion Rate."""
    return audits.unknown_metrics(Warehouse(spark, data_dir)["warehouse_alerts"])


_ORDER_ROW_CHECKS = {
    "orders_out_of_range": ORDERS_OUT_OF_RANGE_SQL,
    "negative_revenue": NEGATIVE_REVENUE_SQL,
    "orphan_orders": _ORPHAN_ORDERS,
}
AUDIT_ORDER_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, * FROM ({query})"
    for name, query in _ORDER_ROW_CHECKS.items()
)


def audit_order_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stored orders to correct, with one row per failed date, sign or channel check."""
    tables = Warehouse(spark, data_dir)
    checks = audits.order_checks(as_of)
    return audits.failed_checks(tables["warehouse_orders"], tables["channels"], checks)


_SPEND_ROW_CHECKS = {
    "spend_out_of_range": SPEND_OUT_OF_RANGE_SQL,
    "negative_spend": NEGATIVE_SPEND_SQL,
    "orphan_spend": _ORPHAN_SPEND,
    "zero_spend_rows": _ZERO_SPEND,
    "net_exceeds_raw": NET_EXCEEDS_RAW_SQL,
}
AUDIT_SPEND_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, * FROM ({query})"
    for name, query in _SPEND_ROW_CHECKS.items()
)


def audit_spend_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return stored spend to correct, with one row per failed date, amount or channel check."""
    tables = Warehouse(spark, data_dir)
    checks = audits.spend_checks(as_of)
    return audits.failed_checks(tables["warehouse_spend"], tables["channels"], checks)


_ALL_CHECKS = {
    "null_customer": "FROM warehouse_orders WHERE customer_id IS NULL",
    "null_product": "FROM warehouse_orders WHERE product IS NULL",
    "null_revenue": "FROM warehouse_orders WHERE revenue IS NULL",
    **_ORDER_ROW_CHECKS,
    **_SPEND_ROW_CHECKS,
    "duplicate_order_keys": DUPLICATE_ORDER_KEYS_SQL,
    "duplicate_order_rows": DUPLICATE_ORDER_ROWS_SQL,
    "duplicate_spend_rows": DUPLICATE_SPEND_ROWS_SQL,
    "revenue_outliers": REVENUE_OUTLIERS_SQL,
    "unknown_channels": UNKNOWN_CHANNELS_SQL,
    "unknown_metrics": UNKNOWN_METRICS_SQL,
}
AUDIT_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS findings FROM ({query})"
    for name, query in _ALL_CHECKS.items()
)


def audit_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run all audit checks, write the failing rows and return the finding count per check."""
    return audit.audit_warehouse(*open_warehouses(spark, data_dir, output_dir), as_of)
