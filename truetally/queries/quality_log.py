"""Queries that write and read the data quality log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truetally.jobs import load
from truetally.jobs.steps import load_id_for
from truetally.plans import quality_log
from truetally.plans.quality_log import (
    DUPLICATE_DETAIL,
    ORDERS_LOG_SPEC,
    SPEND_LOG_SPEC,
)
from truetally.queries import snippets as sql
from truetally.queries.defaults import AS_OF, open_warehouses
from truetally.schemas import STAGING_ORDERS, STAGING_SPEND
from truetally.sources.warehouse import Warehouse

_SPEND_IDENTIFIER = "spend_date || '|' || channel || '|' || campaign_name"

LOG_DUPLICATE_ORDERS_SQL = f"""
SELECT 'staging_orders' AS source_table, 'exact_duplicate' AS issue_type,
       transaction_id AS row_identifier, '{DUPLICATE_DETAIL}' AS detail
FROM {sql.rank_duplicates("staging_orders", STAGING_ORDERS.names)} WHERE copy_no > 1
"""


def log_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log entry for each duplicate staged order, excluding the first occurrence."""
    staging_df = Warehouse(spark, data_dir)["staging_orders"]
    return quality_log.duplicate_entries(staging_df, ORDERS_LOG_SPEC)


LOG_DUPLICATE_SPEND_SQL = f"""
SELECT 'staging_spend' AS source_table, 'exact_duplicate' AS issue_type,
       {_SPEND_IDENTIFIER} AS row_identifier, '{DUPLICATE_DETAIL}' AS detail
FROM {sql.rank_duplicates("staging_spend", STAGING_SPEND.names)} WHERE copy_no > 1
"""


def log_duplicate_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log entry for each duplicate staged spend row, excluding the first occurrence."""
    return quality_log.duplicate_entries(
        Warehouse(spark, data_dir)["staging_spend"], SPEND_LOG_SPEC
    )


LOG_NULL_REVENUE_SQL = f"""
SELECT 'staging_orders' AS source_table, 'null_revenue' AS issue_type,
       transaction_id AS row_identifier, '{ORDERS_LOG_SPEC.detail}' AS detail
FROM staging_orders WHERE trim(coalesce(revenue, ''), ' ') = ''
"""


def log_null_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log entry for each staged order with null or blank revenue."""
    return quality_log.suspect_entries(
        Warehouse(spark, data_dir)["staging_orders"], ORDERS_LOG_SPEC
    )


LOG_ZERO_SPEND_SQL = f"""
SELECT 'staging_spend' AS source_table, 'zero_spend_suspicious' AS issue_type,
       {_SPEND_IDENTIFIER} AS row_identifier, '{SPEND_LOG_SPEC.detail}' AS detail
FROM staging_spend WHERE {sql.parse_money("raw_spend")} = 0
"""


def log_zero_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log entry for each staged spend row whose raw spend is zero."""
    return quality_log.suspect_entries(
        Warehouse(spark, data_dir)["staging_spend"], SPEND_LOG_SPEC
    )


APPEND_QUALITY_LOG_SQL = f"""
SELECT *, {sql.NOW} AS logged_at
FROM (
    {LOG_DUPLICATE_ORDERS_SQL} UNION ALL {LOG_DUPLICATE_SPEND_SQL}
    UNION ALL {LOG_NULL_REVENUE_SQL} UNION ALL {LOG_ZERO_SPEND_SQL}
)
"""


def append_quality_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append one load's issues to a copy of the log and return the new entries."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    output.table("data_quality_log").append(tables["data_quality_log"], "history")
    staging_dfs = tables["staging_orders"], tables["staging_spend"]
    return load.append_quality_log(
        *staging_dfs, output, load_id_for(*staging_dfs), as_of
    )


QUALITY_LOG_SUMMARY_SQL = """
SELECT issue_type, count(*) AS flagged_rows FROM data_quality_log GROUP BY ALL
"""


def quality_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log entries per issue type."""
    return quality_log.summarize_log(Warehouse(spark, data_dir)["data_quality_log"])


QUALITY_LOG_TREND_SQL = """
WITH days AS (
    SELECT logged_at::DATE AS log_date, source_table, issue_type, count(*) AS entries,
           count(DISTINCT lower(row_identifier)) AS identifiers
    FROM data_quality_log WHERE logged_at IS NOT NULL GROUP BY ALL
)
SELECT *, lag(log_date) OVER earlier AS previous_date,
       entries - lag(entries) OVER earlier AS entries_change
FROM days
WINDOW earlier AS (PARTITION BY source_table, issue_type ORDER BY log_date)
"""


def quality_log_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily issue counts by table and type, with the change since the previous log date."""
    return quality_log.daily_issue_trend(Warehouse(spark, data_dir)["data_quality_log"])


FLAGGED_REVENUE_EXPOSURE_SQL = f"""
WITH marked AS (
    SELECT *, EXISTS (
        FROM data_quality_log
        WHERE source_table = 'staging_orders' AND lower(row_identifier) = lower(transaction_id)
    ) AS flagged
    FROM {sql.ORDERS_WITH_CHANNEL}
)
SELECT month, channel_name, count(*) AS order_count, count(*) FILTER (flagged) AS flagged_orders,
       {sql.total("revenue")} AS total_revenue,
       {sql.total("if(flagged, revenue, NULL)")} AS flagged_revenue
FROM marked GROUP BY ALL
"""


def flagged_revenue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders and revenue flagged in the quality log with totals per month and channel."""
    tables = Warehouse(spark, data_dir)
    orders_df = tables["warehouse_orders"]
    log_df = tables["data_quality_log"]
    return quality_log.flagged_revenue_exposure(orders_df, log_df, tables["channels"])
