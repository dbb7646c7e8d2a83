"""Queries on performance alerts."""

from pyspark.sql import DataFrame, SparkSession

from truetally.plans import alerts
from truetally.plans.channel_reports import daily_totals_by_channel_name
from truetally.queries import snippets as sql
from truetally.sources.warehouse import Warehouse

# Alerts joined to daily order and spend totals on date and channel.
ALERT_DAYS = """(
    FROM warehouse_alerts
    LEFT JOIN (
        SELECT order_timestamp::DATE AS alert_date, channel_id, count(*) AS orders,
               sum(revenue)::DECIMAL(20, 2) AS revenue
        FROM warehouse_orders GROUP BY ALL
    ) USING (alert_date, channel_id)
    LEFT JOIN (
        SELECT spend_date AS alert_date, channel_id, sum(net_spend) AS spend
        FROM warehouse_spend GROUP BY ALL
    ) USING (alert_date, channel_id)
)"""

ALERT_REVENUE_CONTEXT_SQL = f"""
SELECT alert_date, channel_name, metric, current_period_value, comparison_period_value,
       revenue AS revenue_that_day
FROM {ALERT_DAYS} JOIN channels USING (channel_id)
ORDER BY alert_date, alert_id
"""


def alert_revenue_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert with its channel's actual revenue for that day, as a sanity check."""
    tables = Warehouse(spark, data_dir)
    orders = tables["warehouse_orders"]
    channels = tables["channels"]
    return alerts.revenue_context(tables["warehouse_alerts"], orders, channels)


RECHECK_ALERTS_SQL = f"""
SELECT alert_id, metric, current_period_value,
       CASE lower(metric) WHEN 'roas' THEN {sql.ratio("revenue", "spend")}
                          WHEN 'cpa' THEN {sql.ratio("nullif(spend, 0)", "orders")}
       END AS recomputed_value,
       CASE WHEN recomputed_value IS NULL THEN 'unverifiable'
            WHEN 10 * abs(current_period_value - recomputed_value) <= abs(recomputed_value)
                THEN 'confirmed'
            ELSE 'contradicted' END AS verdict
FROM {ALERT_DAYS}
"""


def recheck_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each imported ROAS and CPA alert against the stored orders and spend."""
    tables = Warehouse(spark, data_dir)
    orders = tables["warehouse_orders"]
    spend = tables["warehouse_spend"]
    return alerts.verify_against_facts(tables["warehouse_alerts"], orders, spend)


DERIVE_PERFORMANCE_ALERTS_SQL = f"""
WITH days AS {sql.CHANNEL_DAYS}, periods AS (
    SELECT today.day AS alert_date, today.channel_name, (today.day - past.day) // 7 AS weeks_ago,
           sum(past.orders) AS orders, {sql.total("past.revenue")} AS revenue,
           sum(past.spend) AS spend
    FROM days AS today
    JOIN days AS past
        ON past.channel_name = today.channel_name AND today.day - past.day BETWEEN 0 AND 13
    WHERE today.spend IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT *, unnest(['ROAS', 'CPA']) AS metric,
           unnest([{sql.ratio("revenue", "spend")}, {sql.ratio("spend", "orders")}]) AS figure
    FROM periods WHERE spend > 0
)
SELECT alert_date, channel_name, metric,
       max(figure) FILTER (weeks_ago = 0) AS current_period_value,
       max(figure) FILTER (weeks_ago = 1) AS comparison_period_value
FROM figures
GROUP BY ALL
HAVING comparison_period_value > 0
   AND 4 * abs(current_period_value - comparison_period_value) >= comparison_period_value
"""


def derive_performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts from the fact tables for week-over-week ROAS/CPA changes of 25% or more."""
    return alerts.generate_change_alerts(
        daily_totals_by_channel_name(*Warehouse(spark, data_dir).facts())
    )
