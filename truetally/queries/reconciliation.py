"""Queries that reconcile staged data with loaded data."""

from pyspark.sql import DataFrame, SparkSession

from truetally.plans import reconciliation
from truetally.queries import snippets as sql
from truetally.queries.loads import (
    VALIDATED_ORDERS,
    VALIDATED_SPEND,
    DEDUP_ORDERS_SQL,
    QUARANTINE_ORDERS_SQL,
    RANKED_ORDERS,
    RANKED_SPEND,
)
from truetally.schemas import STAGING_ORDERS
from truetally.sources.warehouse import Warehouse


def _bridge_sql(
    validated_sql: str, ranked_sql: str, channel_expr: str, amount_col: str
) -> str:
    return f"""
    WITH outcomes AS (
        SELECT channel, {amount_col}, if(reasons = '', 'loaded', 'rejected') AS outcome FROM {validated_sql}
        UNION ALL
        SELECT channel, {amount_col}, 'dropped_copy' FROM {ranked_sql} WHERE copy_no > 1
    )
    SELECT coalesce({sql.channel_name(channel_expr)}, 'Unknown') AS channel_name, outcome,
           count(*) AS row_count, count(*) - count(amount) AS rows_without_amount,
           {sql.total("amount")} AS {amount_col}
    FROM (SELECT *, {sql.parse_money(amount_col)} AS amount FROM outcomes)
    GROUP BY ALL
    """


REVENUE_BRIDGE_SQL = _bridge_sql(VALIDATED_ORDERS, RANKED_ORDERS, "channel", "revenue")


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported revenue with validated revenue per channel."""
    return reconciliation.revenue_bridge(Warehouse(spark, data_dir)["staging_orders"])


SPEND_BRIDGE_SQL = _bridge_sql(
    VALIDATED_SPEND, RANKED_SPEND, "replace(channel, '_', ' ')", "net_spend"
)


def spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported net spend with validated net spend per channel."""
    return reconciliation.spend_bridge(Warehouse(spark, data_dir)["staging_spend"])


_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [lower({column})]) > 1, '{column}', NULL)"
    for column in STAGING_ORDERS.names[1:]
)

CONFLICTING_ORDER_VERSIONS_SQL = f"""
SELECT min(transaction_id) AS transaction_id, sum(copies)::BIGINT AS row_count,
       count(*) AS versions, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM ({DEDUP_ORDERS_SQL}) AS survivors
WHERE survivors.transaction_id IS NOT NULL
GROUP BY lower(survivors.transaction_id)
HAVING count(*) > 1
"""


def conflicting_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions rejected for conflicting versions, with the columns to fix upstream."""
    return reconciliation.conflicting_order_versions(
        Warehouse(spark, data_dir)["staging_orders"]
    )


REPAIRABLE_ORDERS_SQL = rf"""
WITH rewritten AS (
    SELECT *, replace({sql.stripped("channel")}, '_', ' ') AS new_channel,
           regexp_replace({sql.stripped("revenue")}, '^\$| USD$', '', 'g') AS new_revenue,
           regexp_replace(
               regexp_replace({sql.stripped("order_timestamp")}, '(:\d\d):00$', '\1'),
               '^(\d\d\d\d)-(\d\d)-(\d\d)[ T]', '\3/\2/\1 '
           ) AS new_time
    FROM ({QUARANTINE_ORDERS_SQL})
    WHERE list_has_all(['bad_timestamp', 'unknown_channel', 'bad_revenue'], split(reasons, ','))
), typed AS (
    SELECT transaction_id, customer_id, {sql.parse_day_first_timestamp("new_time")} AS order_timestamp,
           channel_id, {sql.parse_money("new_revenue")} AS revenue, trim(product, ' ') AS product,
           reasons AS mended, coalesce(trim(new_revenue, ' '), '') = '' AS is_blank
    FROM rewritten JOIN channels ON channel_name = {sql.channel_name("new_channel")}
)
SELECT * EXCLUDE (is_blank) FROM typed
WHERE order_timestamp IS NOT NULL AND (revenue IS NOT NULL OR is_blank)
"""


def repairable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders rejected only for formatting, as they would load after normalization."""
    tables = Warehouse(spark, data_dir)
    return reconciliation.repairable_orders(
        tables["staging_orders"], tables["channels"]
    )
