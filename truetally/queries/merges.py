"""Queries that merge the staged delivery into the warehouse history.

The output directory is initialized with a copy of the input history. If it is reused, a new
delivery is merged into its current state, and an already applied delivery is a no-op.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.jobs import merge, publish, update
from truetally.jobs.build import seed_channels
from truetally.jobs.changes import record_changes
from truetally.jobs.load import adopt_history
from truetally.jobs.steps import load_id_for, run_concurrently
from truetally.operators.frames import union_all
from truetally.plans.channel_reports import DAILY_REVENUE_VIEW, DAILY_SPEND_VIEW
from truetally.queries import channel_reports as reports
from truetally.queries.alerts import ALERT_REVENUE_CONTEXT_SQL
from truetally.queries.defaults import AS_OF, open_warehouses
from truetally.queries.loads import (
    LOAD_ALERTS_SQL,
    LOAD_ORDERS_SQL,
    LOAD_SPEND_SQL,
    QUARANTINE_SQL_BY_TABLE,
)
from truetally.queries.quality_log import APPEND_QUALITY_LOG_SQL
from truetally.queries.quality_report import QUALITY_BREAKDOWN_SQL
from truetally.sources.scratch import materialize
from truetally.sources.warehouse import Warehouse, change_feed_name

_HISTORY_TABLES = "warehouse_orders", "warehouse_spend", "warehouse_alerts"

UPSERT_ORDERS_SQL = f"""
WITH incoming AS ({LOAD_ORDERS_SQL})
SELECT new_row.*,
       CASE WHEN count(old_row.transaction_id) = 0 THEN 'inserted'
            WHEN count(*) = 1 AND bool_and(old_row IS NOT DISTINCT FROM new_row) THEN 'unchanged'
            ELSE 'updated' END AS action
FROM incoming AS new_row
LEFT JOIN warehouse_orders AS old_row
    ON lower(old_row.transaction_id) = lower(new_row.transaction_id)
GROUP BY ALL
UNION ALL
SELECT *, 'kept' FROM warehouse_orders
WHERE lower(transaction_id) NOT IN (SELECT lower(transaction_id) FROM incoming)
"""


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late-arriving, resent and corrected orders, and return the merged table."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    inputs = tables["staging_orders"], tables["channels"]
    return merge.upsert_orders(
        tables["warehouse_orders"], *inputs, output, load_id_for(*inputs)
    )


_SAME_CAMPAIGN_DAY = """
    old_row.spend_date = new_row.spend_date AND old_row.channel_id = new_row.channel_id
    AND lower(old_row.campaign_name) = lower(new_row.campaign_name)
"""

MERGE_SPEND_RESTATEMENTS_SQL = f"""
WITH incoming AS ({LOAD_SPEND_SQL})
SELECT *, if(
    EXISTS (FROM warehouse_spend AS old_row WHERE {_SAME_CAMPAIGN_DAY}), 'restated', 'inserted'
) AS action
FROM incoming AS new_row
UNION ALL
SELECT * EXCLUDE (spend_id), 'kept'
FROM warehouse_spend AS old_row ANTI JOIN incoming AS new_row ON {_SAME_CAMPAIGN_DAY}
"""


def merge_spend_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge staged spend, replacing restated campaign days, and return the merged table."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    inputs = tables["staging_spend"], tables["channels"]
    return merge.merge_spend(
        tables["warehouse_spend"], *inputs, output, load_id_for(*inputs)
    )


APPEND_ALERTS_SQL = f"""
SELECT * EXCLUDE (alert_id), 'kept' AS action FROM warehouse_alerts
UNION ALL SELECT *, 'inserted' FROM ({LOAD_ALERTS_SQL})
"""


def append_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid staged alerts with new IDs and return the resulting table."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    inputs = tables["staging_alerts"], tables["channels"]
    return merge.append_alerts(
        tables["warehouse_alerts"], *inputs, output, load_id_for(*inputs)
    )


REFRESH_DAILY_REVENUE_SQL = f"""
WITH both_states AS (
    SELECT *, true AS is_old FROM warehouse_orders
    UNION ALL
    SELECT * EXCLUDE (action), false FROM ({UPSERT_ORDERS_SQL})
)
SELECT order_timestamp::DATE AS order_date, channel_name,
       count(*) FILTER (is_old) AS old_order_count, count(*) FILTER (NOT is_old) AS new_order_count,
       (sum(revenue) FILTER (is_old))::DECIMAL(20, 2) AS old_revenue,
       (sum(revenue) FILTER (NOT is_old))::DECIMAL(20, 2) AS new_revenue
FROM both_states JOIN channels USING (channel_id)
GROUP BY ALL
HAVING old_order_count <> new_order_count OR old_revenue IS DISTINCT FROM new_revenue
"""


def refresh_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored daily revenue for the staged orders and return the changed aggregates."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    inputs = tables["warehouse_orders"], tables["staging_orders"], tables["channels"]
    return merge.refresh_daily_revenue(*inputs, output, load_id_for(*inputs))


ORDER_CHANGE_FEED_SQL = f"""
WITH merged AS ({UPSERT_ORDERS_SQL})
SELECT 0 AS delivery, 'added' AS change, * FROM warehouse_orders
UNION ALL
SELECT 1, 'added', * EXCLUDE (action) FROM merged WHERE action IN ('inserted', 'updated')
UNION ALL
SELECT 1, 'withdrawn', * FROM warehouse_orders
WHERE lower(transaction_id) IN (SELECT lower(transaction_id) FROM merged WHERE action = 'updated')
"""


def order_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the orders change feed for the initial history load and the staged delivery."""
    _, output = open_warehouses(spark, data_dir, output_dir)
    upsert_orders(spark, data_dir, output.root)
    record_changes(output)
    return output[change_feed_name("warehouse_orders")]


def _copy_history(tables: Warehouse, output: Warehouse, *table_names: str) -> None:
    steps = [partial(adopt_history, output, name, tables[name]) for name in table_names]
    run_concurrently(
        output.spark, [*steps, partial(seed_channels, output, tables["channels"])]
    )


def _with_merged_tables(query: str) -> str:
    """Wrap a query in CTEs that shadow the warehouse tables with their post-merge state."""
    return f"""
    WITH new_orders AS ({UPSERT_ORDERS_SQL}), new_spend AS ({MERGE_SPEND_RESTATEMENTS_SQL}),
         new_alerts AS ({APPEND_ALERTS_SQL})
    SELECT * FROM (
        WITH warehouse_orders AS (SELECT * EXCLUDE (action) FROM new_orders),
             warehouse_spend AS (SELECT 0 AS spend_id, * EXCLUDE (action) FROM new_spend),
             warehouse_alerts AS (SELECT 0 AS alert_id, * EXCLUDE (action) FROM new_alerts)
        SELECT * FROM ({query})
    )
    """


def _delivery_counts_sql(delivery_number: int) -> str:
    """Build SQL for a delivery's per-table merge counts. Reads prior log entries from `logged`."""
    merge_specs = [
        ("orders", UPSERT_ORDERS_SQL, "coalesce(sum(revenue), 0)"),
        ("spend", MERGE_SPEND_RESTATEMENTS_SQL, "coalesce(sum(net_spend), 0)"),
        ("alerts", APPEND_ALERTS_SQL, "NULL"),
    ]
    fact_queries = [f"""
        SELECT {delivery_number} AS delivery, '{feed}' AS tbl,
               (SELECT count(*) FROM warehouse_{feed}) AS rows_before, loaded AS rows_loaded,
               (SELECT count(*) FROM warehouse_{feed}) - kept AS rows_replaced,
               (SELECT count(*) FROM ({QUARANTINE_SQL_BY_TABLE[f"staging_{feed}"]})) AS rows_rejected,
               kept + loaded AS rows_after, amount_after
        FROM (
            SELECT count(*) FILTER (action = 'kept') AS kept, count(*) - kept AS loaded,
                   {amount_expr}::DECIMAL(20, 2) AS amount_after
            FROM ({merge_sql})
        )
        """ for feed, merge_sql, amount_expr in merge_specs]
    log_query = f"""
        SELECT {delivery_number}, 'data_quality_log', earlier, loaded, 0, 0, earlier + loaded, NULL
        FROM (SELECT count(*) AS loaded FROM ({APPEND_QUALITY_LOG_SQL})),
             (SELECT count(*) AS earlier FROM logged WHERE delivery < {delivery_number})
    """
    return " UNION ALL ".join([*fact_queries, log_query])


UPDATE_WAREHOUSE_SQL = f"""
WITH logged AS (
    SELECT 0 AS delivery FROM data_quality_log UNION ALL SELECT 1 FROM ({APPEND_QUALITY_LOG_SQL})
)
{_delivery_counts_sql(1)}
UNION ALL ({_with_merged_tables(f"WITH {reports.STAGING_CTES} {_delivery_counts_sql(2)}")})
"""


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Merge the staging tables and then the raw exports, reconciling every table after each."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    _copy_history(tables, output, *_HISTORY_TABLES, "data_quality_log")
    return union_all(
        update.update_warehouse(output, delivery, as_of).select(
            F.lit(n).alias("delivery"), "*"
        )
        for n, delivery in enumerate([tables, tables["export_lines"]], start=1)
    )


_TOTAL_COLUMNS = "total_revenue", "total_spend", "NULL"

# Dataset name -> (query, revenue column, spend column, issue count column).
_PUBLISHED_DATASETS = {
    "daily_roas": (reports.DAILY_ROAS_SQL, "total_revenue", "total_net_spend", "NULL"),
    "monthly_revenue": (reports.MONTHLY_REVENUE_SQL, "monthly_revenue", "NULL", "NULL"),
    "channel_performance": (reports.CHANNEL_PERFORMANCE_SQL, *_TOTAL_COLUMNS),
    "kpi_totals": (reports.KPI_TOTALS_SQL, *_TOTAL_COLUMNS),
    "alert_revenue_context": (
        ALERT_REVENUE_CONTEXT_SQL,
        "revenue_that_day",
        "NULL",
        "NULL",
    ),
    "quality_breakdown": (QUALITY_BREAKDOWN_SQL, "NULL", "NULL", "n"),
    DAILY_REVENUE_VIEW: (
        reports.DAILY_REVENUE_BY_CHANNEL_SQL,
        "total_revenue",
        "NULL",
        "NULL",
    ),
    DAILY_SPEND_VIEW: (
        reports.DAILY_SPEND_BY_CHANNEL_SQL,
        "NULL",
        "total_net_spend",
        "NULL",
    ),
}


def _dataset_summary_exprs(dataset: str) -> list[str]:
    _, revenue_col, spend_col, issues_col = _PUBLISHED_DATASETS[dataset]
    return [
        f"'{dataset}' AS dataset",
        "count(*) AS row_count",
        f"CAST(sum({revenue_col}) AS DECIMAL(30, 2)) AS revenue",
        f"CAST(sum({spend_col}) AS DECIMAL(30, 2)) AS spend",
        f"CAST(sum({issues_col}) AS BIGINT) AS issues",
    ]


PUBLISH_DASHBOARD_DATASETS_SQL = _with_merged_tables(
    " UNION ALL ".join(
        f"SELECT {', '.join(_dataset_summary_exprs(dataset))} FROM ({query})"
        for dataset, (query, *_) in _PUBLISHED_DATASETS.items()
    )
)


def publish_dashboard_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish, merge the staged delivery, republish, and summarize the published datasets."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    _copy_history(tables, output, *_HISTORY_TABLES)
    staging_df = tables.as_stored("staging_orders")
    publish.publish_datasets(output, output, as_of, staging_df)
    merge.merge_delivery(tables, output, as_of)
    datasets = publish.publish_datasets(output, output, as_of, staging_df)

    published = {
        name: spark.read.parquet(output.published_path(name)) for name in datasets
    }
    published |= {
        view: spark.table(view) for view in (DAILY_REVENUE_VIEW, DAILY_SPEND_VIEW)
    }
    return materialize(
        union_all(
            df.selectExpr(_dataset_summary_exprs(name))
            for name, df in published.items()
        )
    )
