"""Marketing channel performance queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truetally.jobs import dashboard, publish
from truetally.jobs.ingest import ingest_lines
from truetally.plans import channel_reports as reports
from truetally.queries import snippets as sql
from truetally.queries.defaults import AS_OF, open_warehouses
from truetally.queries.landing import INGEST_STAGING_CSV_SQL
from truetally.queries.loads import LOAD_ORDERS_SQL, LOAD_SPEND_SQL
from truetally.schemas import FEEDS
from truetally.sources.warehouse import Warehouse

DAILY_REVENUE_BY_CHANNEL_SQL = f"""
SELECT day AS order_date, channel_name, sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       count(*) AS order_count
FROM {sql.ORDERS_WITH_CHANNEL} GROUP BY ALL
"""


def daily_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and order count by day and channel, and register a temp view."""
    warehouse = Warehouse(spark, data_dir)
    daily_df = reports.daily_revenue(
        warehouse["warehouse_orders"], warehouse["channels"]
    )
    daily_df.createOrReplaceTempView(reports.DAILY_REVENUE_VIEW)
    return daily_df


DAILY_SPEND_BY_CHANNEL_SQL = f"""
SELECT spend_date, channel_name, {sql.total("raw_spend")} AS total_raw_spend,
       {sql.total("net_spend")} AS total_net_spend
FROM {sql.SPEND_WITH_CHANNEL} GROUP BY ALL
"""


def daily_spend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw and net spend by day and channel, and register a temp view."""
    warehouse = Warehouse(spark, data_dir)
    daily_df = reports.daily_spend(warehouse["warehouse_spend"], warehouse["channels"])
    daily_df.createOrReplaceTempView(reports.DAILY_SPEND_VIEW)
    return daily_df


_JOINED_DAILY_VIEWS = f"""
SELECT coalesce(order_date, spend_date) AS report_date,
       coalesce(revenue.channel_name, spend.channel_name) AS channel_name,
       order_count, total_revenue, total_raw_spend, total_net_spend
FROM {reports.DAILY_REVENUE_VIEW} AS revenue
FULL JOIN {reports.DAILY_SPEND_VIEW} AS spend
    ON order_date = spend_date AND revenue.channel_name = spend.channel_name
"""

REGISTER_VIEWS_SQL = f"""
WITH {reports.DAILY_REVENUE_VIEW} AS ({DAILY_REVENUE_BY_CHANNEL_SQL}),
     {reports.DAILY_SPEND_VIEW} AS ({DAILY_SPEND_BY_CHANNEL_SQL})
{_JOINED_DAILY_VIEWS}
"""


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the daily revenue and spend views and return their full outer join."""
    reports.register_daily_views(*Warehouse(spark, data_dir).facts())
    return spark.sql(_JOINED_DAILY_VIEWS)


DAILY_ROAS_SQL = f"""
SELECT day AS order_date, channel_name, revenue::DECIMAL(20, 2) AS total_revenue,
       spend::DECIMAL(20, 2) AS total_net_spend, {sql.ratio("revenue", "spend")} AS roas
FROM {sql.CHANNEL_DAYS}
WHERE orders > 0 AND spend IS NOT NULL
ORDER BY order_date, channel_name
"""


def daily_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ROAS (revenue / net spend) per channel for days with both orders and spend."""
    return reports.daily_roas(*Warehouse(spark, data_dir).facts())


MONTHLY_REVENUE_SQL = f"""
SELECT channel_name, month, sum(revenue)::DECIMAL(20, 2) AS monthly_revenue
FROM {sql.ORDERS_WITH_CHANNEL} GROUP BY ALL ORDER BY ALL
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by channel and calendar month."""
    warehouse = Warehouse(spark, data_dir)
    return reports.monthly_revenue(warehouse["warehouse_orders"], warehouse["channels"])


_CHANNEL_TOTALS = f"""(
    SELECT channel_name, coalesce(sum(orders), 0)::BIGINT AS order_count,
           {sql.total("revenue")} AS total_revenue, {sql.total("spend")} AS total_spend
    FROM channels LEFT JOIN {sql.CHANNEL_DAYS} USING (channel_name)
    GROUP BY ROLLUP (channel_name)
)"""
_CPA = sql.ratio("nullif(total_spend, 0)", "order_count")
_ROAS = sql.ratio("total_revenue", "total_spend")

CHANNEL_ROAS_SQL = f"""
SELECT channel_name, total_revenue, total_spend, {_ROAS} AS overall_roas
FROM {_CHANNEL_TOTALS} WHERE channel_name IS NOT NULL
"""


def channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time revenue, spend and ROAS per channel."""
    return reports.channel_roas(*Warehouse(spark, data_dir).facts())


CHANNEL_PERFORMANCE_SQL = f"""
SELECT *, {_CPA} AS cpa, {_ROAS} AS roas FROM {_CHANNEL_TOTALS} WHERE channel_name IS NOT NULL
"""


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time order count, revenue, spend, CPA and ROAS per channel."""
    return reports.channel_performance(*Warehouse(spark, data_dir).facts())


KPI_TOTALS_SQL = f"""
SELECT total_spend, total_revenue, {_ROAS} AS overall_roas, order_count AS total_orders
FROM {_CHANNEL_TOTALS} WHERE channel_name IS NULL
"""


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: total spend, total revenue, overall ROAS and order count."""
    return reports.kpi_totals(*Warehouse(spark, data_dir).facts())


WEEKLY_CHANNEL_REPORT_SQL = f"""
WITH totals AS (
    SELECT date_trunc('week', day)::DATE AS week_start, channel_name,
           sum(orders)::BIGINT AS order_count, {sql.total("revenue")} AS total_revenue,
           {sql.total("spend")} AS total_spend
    FROM {sql.CHANNEL_DAYS} GROUP BY ALL
), weeks AS (
    SELECT *, {_CPA} AS cpa, {_ROAS} AS roas FROM totals
)
SELECT this.*, (this.total_revenue - earlier.total_revenue)::DECIMAL(20, 2) AS revenue_change,
       (this.total_spend - earlier.total_spend)::DECIMAL(20, 2) AS spend_change
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.channel_name = this.channel_name AND earlier.week_start = this.week_start - 7
"""


def weekly_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly channel metrics with week-over-week changes for marketing and finance."""
    return reports.weekly_report(
        reports.daily_totals_by_channel_name(*Warehouse(spark, data_dir).facts())
    )


ROLLING_CHANNEL_ROAS_SQL = f"""
WITH days AS {sql.CHANNEL_DAYS}, spans AS (
    SELECT today.day AS report_date, today.channel_name,
           {sql.total("if(today.day - past.day < 7, past.revenue, 0)")} AS revenue_7d,
           {sql.total("if(today.day - past.day < 7, past.spend, 0)")} AS spend_7d,
           {sql.total("past.revenue")} AS revenue_28d, {sql.total("past.spend")} AS spend_28d
    FROM days AS today
    JOIN days AS past
        ON past.channel_name = today.channel_name AND today.day - past.day BETWEEN 0 AND 27
    WHERE today.spend IS NOT NULL
    GROUP BY ALL
)
SELECT report_date, channel_name,
       revenue_7d, spend_7d, {sql.ratio("revenue_7d", "spend_7d")} AS roas_7d,
       revenue_28d, spend_28d, {sql.ratio("revenue_28d", "spend_28d")} AS roas_28d
FROM spans
"""


def rolling_channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 7-day and 28-day ROAS to smooth out daily noise and missing days."""
    return reports.rolling_roas(
        reports.daily_totals_by_channel_name(*Warehouse(spark, data_dir).facts())
    )


MISSING_CHANNEL_DAYS_SQL = f"""
WITH days AS (
    FROM {sql.CHANNEL_DAYS} WHERE channel_name IN ('Google Ads', 'Meta Ads')
), calendar AS (
    SELECT channel_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY channel_name
), gaps AS (
    SELECT channel_name, day,
           CASE WHEN orders IS NULL THEN 'no_data' WHEN orders = 0 THEN 'no_orders'
                WHEN spend IS NULL THEN 'no_spend' END AS gap_type,
           day - (row_number() OVER (PARTITION BY channel_name, gap_type ORDER BY day))::INT AS run
    FROM calendar LEFT JOIN days USING (channel_name, day)
)
SELECT channel_name, min(day) AS first_date, max(day) AS last_date, gap_type, count(*)::INT AS days
FROM gaps WHERE gap_type IS NOT NULL GROUP BY channel_name, gap_type, run
"""


def missing_channel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges excluded from daily ROAS because orders, spend or both are missing."""
    return reports.find_missing_days(
        reports.daily_totals_by_channel_name(*Warehouse(spark, data_dir).facts())
    )


_WAREHOUSE_CTES = (
    f"warehouse_orders AS ({LOAD_ORDERS_SQL}), warehouse_spend AS ({LOAD_SPEND_SQL})"
)
STAGING_TO_DAILY_ROAS_SQL = f"WITH {_WAREHOUSE_CTES} {DAILY_ROAS_SQL}"


def staging_to_daily_roas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the staged orders and spend, publish the channel reports and return daily ROAS."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    publish.staging_to_reports(source, target)
    return target["report_daily_roas"].orderBy("order_date", "channel_name")


STAGING_CTES = ", ".join(f"""
    staging_{feed} AS (
        SELECT {", ".join(f"field_{n} AS {name}" for n, name in enumerate(schema.names, 1))}
        FROM ({INGEST_STAGING_CSV_SQL}) WHERE feed = '{feed}' AND status = 'staged'
    )
    """ for feed, schema in FEEDS.items())

EXPORTS_TO_CHANNEL_DASHBOARD_SQL = f"""
WITH {STAGING_CTES}, {_WAREHOUSE_CTES}
SELECT * REPLACE (coalesce(channel_name, 'All channels') AS channel_name),
       {_CPA} AS cpa, {_ROAS} AS roas
FROM {_CHANNEL_TOTALS}
"""


def exports_to_channel_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    exports_dir: str | None = None,
) -> DataFrame:
    """Ingest, validate and clean raw exports, then publish the channel dashboard with totals."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    if exports_dir:
        return dashboard.exports_to_dashboard(exports_dir, target, as_of)
    ingest_lines(source["export_lines"], target)
    return dashboard.refresh_dashboard(target, source["channels"], as_of)
