"""Publish the latest snapshot of each report for dashboards and other downstream tools."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from truetally.jobs import load
from truetally.jobs.changes import ADDED, record_changes
from truetally.jobs.steps import load_id_for, run_concurrently
from truetally.plans import alerts, channel_reports, quality_report
from truetally.sources.filesystem import Folder
from truetally.sources.scratch import materialize
from truetally.sources.warehouse import Tables, Warehouse, change_feed_name

# SQL templates for the daily views. Input rows have a `sign`: 1 for inserts, -1 for deletes.
_PERSISTENT_VIEWS = {
    channel_reports.DAILY_REVENUE_VIEW: """
        SELECT to_date(order_timestamp) AS order_date, channel_name,
               CAST(if(sum(if(revenue IS NULL, 0, sign)) > 0, sum(sign * revenue), NULL)
                   AS DECIMAL(20, 2)) AS total_revenue,
               sum(sign) AS order_count
        FROM ({warehouse_orders}) JOIN ({channels}) USING (channel_id)
        GROUP BY to_date(order_timestamp), channel_name HAVING sum(sign) > 0
    """,
    channel_reports.DAILY_SPEND_VIEW: """
        SELECT spend_date, channel_name,
               CAST(sum(sign * raw_spend) AS DECIMAL(20, 2)) AS total_raw_spend,
               CAST(sum(sign * net_spend) AS DECIMAL(20, 2)) AS total_net_spend
        FROM ({warehouse_spend}) JOIN ({channels}) USING (channel_id)
        GROUP BY spend_date, channel_name HAVING sum(sign) > 0
    """,
}


def publish_reports(
    orders: DataFrame, spend: DataFrame, channels: DataFrame, output: Warehouse
) -> None:
    """Register the daily views and publish the daily, monthly and all-time `report_*` datasets."""
    channel_reports.register_daily_views(orders, spend, channels)
    daily = materialize(
        channel_reports.daily_totals_by_channel_name(orders, spend, channels)
    )
    reports = {
        "report_daily_roas": channel_reports.sorted_daily_roas(daily),
        "report_monthly_revenue": channel_reports.revenue_by_month(daily),
        "report_channel_roas": channel_reports.roas_by_channel(daily, channels),
    }
    _publish_all(reports, output)


def staging_to_reports(staging: Tables, warehouse: Warehouse) -> None:
    """Load staged orders and spend, quarantine rejected rows, and run `publish_reports`."""
    staged = (staging["staging_orders"], staging["staging_spend"])
    channels = staging["channels"]
    load_id = load_id_for(*staged, channels)
    loads = zip((load.load_orders, load.load_spend), staged)
    steps = [
        partial(load_fn, df, channels, warehouse, load_id) for load_fn, df in loads
    ]
    publish_reports(*run_concurrently(warehouse.spark, steps), channels, warehouse)


def publish_datasets(
    warehouse: Warehouse,
    output: Warehouse,
    as_of: datetime,
    staged: DataFrame | None = None,
) -> list[str]:
    """Publish the dashboard datasets, create the persistent views, and return the dataset names.

    Args:
        staged: the input orders for `quality_breakdown`. Defaults to the warehouse's
            `staging_orders`. If neither is available, that dataset is skipped.
    """
    orders, spend, channels = warehouse.facts()
    daily_by_id = materialize(channel_reports.daily_totals_by_channel_id(orders, spend))
    daily_by_name = channel_reports.roll_up_to_channel_name(daily_by_id, channels)
    totals = channel_reports.all_time_totals_from_daily(daily_by_id, channels)
    alert_df = warehouse["warehouse_alerts"]
    sales = alerts.daily_sales_from_totals(daily_by_id)
    datasets = {
        "daily_roas": channel_reports.sorted_daily_roas(daily_by_name),
        "monthly_revenue": channel_reports.revenue_by_month(daily_by_name),
        "channel_performance": channel_reports.performance_from_totals(totals),
        "kpi_totals": channel_reports.kpis_from_totals(totals),
        "alert_revenue_context": alerts.revenue_context_from_daily_sales(
            alert_df, sales, channels
        ),
    }
    if staged is None and "staging_orders" in warehouse:
        staged = warehouse.as_stored("staging_orders")
    if staged is not None:
        issues = quality_report.find_issues(staged, as_of)
        datasets["quality_breakdown"] = quality_report.count_issues_by_type(issues)
    _publish_all(datasets, output)
    create_persistent_views(warehouse)
    return list(datasets)


def create_persistent_views(warehouse: Warehouse) -> None:
    """Create both daily views in the session's catalog. They persist as long as the catalog does.

    The views aggregate the change feeds, so they reflect later loads without being recreated.
    """
    record_changes(warehouse)
    # Use absolute paths, since a later session may have a different working directory.
    warehouse = Warehouse(
        warehouse.spark, Folder(warehouse.spark, warehouse.root).absolute()
    )
    sources = {
        name: _signed_changes_sql(warehouse, name)
        for name in ("warehouse_orders", "warehouse_spend")
    }
    sources["channels"] = (
        f"SELECT * FROM {_files(warehouse.delivered_path('channels'))}"
    )
    if warehouse.table("channels").commits():
        relation = _files(warehouse.table("channels").folder.path)
        is_latest = f"`commit` = (SELECT max(`commit`) FROM {relation})"
        sources["channels"] = (
            f"SELECT channel_id, channel_name FROM {relation} WHERE {is_latest}"
        )
    for view, template in _PERSISTENT_VIEWS.items():
        warehouse.spark.catalog.dropTempView(view)
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {template.format(**sources)}"
        )


def _signed_changes_sql(warehouse: Warehouse, table_name: str) -> str:
    changes = warehouse.table(change_feed_name(table_name))
    if changes.commits():
        return f"SELECT *, if(change = '{ADDED}', 1, -1) AS sign FROM {_files(changes.folder.path)}"
    return f"SELECT *, 1 AS sign FROM {_files(warehouse.delivered_path(table_name))}"


def _files(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _publish_all(datasets: Mapping[str, DataFrame], output: Warehouse) -> None:
    run_concurrently(
        output.spark,
        [partial(output.publish, *dataset) for dataset in datasets.items()],
    )
