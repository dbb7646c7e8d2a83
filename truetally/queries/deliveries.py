"""Queries for monitoring the timeliness, completeness and drift of data deliveries."""

from pyspark.sql import DataFrame, SparkSession

from truetally.operators.constraints import select_valid_rows
from truetally.plans import deliveries, tracing
from truetally.plans.channels import standard_channel_ids
from truetally.plans.cleaning import check_orders
from truetally.queries import snippets as sql
from truetally.queries.channel_reports import STAGING_CTES
from truetally.queries.landing import INGEST_STAGING_CSV_SQL
from truetally.queries.loads import LOAD_ORDERS_SQL, QUARANTINE_SQL_BY_TABLE
from truetally.schemas import FEEDS
from truetally.sources.warehouse import Warehouse

ORDER_ARRIVAL_LAG_SQL = f"""
WITH first_copies AS (
    SELECT lower(COLUMNS('field_.')), min(received_at) AS received_at
    FROM ({INGEST_STAGING_CSV_SQL}) JOIN export_lines USING (file_name, line_no, feed)
    WHERE feed = 'orders' AND status = 'staged'
    GROUP BY ALL
), lags AS (
    SELECT coalesce({sql.channel_name("field_4")}, 'Unknown') AS channel_name,
           CASE WHEN ordered_at BETWEEN '2020-01-01' AND received_at
                THEN (received_at::DATE - ordered_at::DATE)::INT END AS lag_days,
           count(*) AS order_count, {sql.total(sql.parse_money("field_5"))} AS revenue
    FROM (SELECT *, {sql.parse_day_first_timestamp("field_3")} AS ordered_at FROM first_copies)
    GROUP BY ALL
)
SELECT *, CASE WHEN lag_days IS NOT NULL THEN
              sum(order_count) OVER (PARTITION BY channel_name ORDER BY lag_days NULLS LAST)
              / sum(order_count) OVER (PARTITION BY channel_name)
          END AS arrived_share
FROM lags
"""


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order arrival lag distribution in days, showing when daily data is complete."""
    return deliveries.arrival_lag(Warehouse(spark, data_dir)["export_lines"])


def _trace_feed_sql(feed: str) -> str:
    schema_cols = FEEDS[feed].names
    field_cols = [f"field_{position}" for position in range(1, len(schema_cols) + 1)]
    dedup_keys = (
        ["file_name", "line_no"]
        if feed == "alerts"
        else [f"lower({name})" for name in field_cols]
    )
    join_condition = " AND ".join(
        f"{field} = {name}" for field, name in zip(field_cols, schema_cols)
    )
    return f"""
    SELECT file_name, line_no, feed,
           if(is_copy, 'dropped_copy', if(reasons IS NULL, 'loaded', 'rejected')),
           if(is_copy, NULL, reasons), if(is_copy, first_file, NULL), if(is_copy, first_line, NULL)
    FROM (
        SELECT *, row_number() OVER alike > 1 AS is_copy,
               first(file_name) OVER alike AS first_file, first(line_no) OVER alike AS first_line
        FROM lines WHERE feed = '{feed}' AND status = 'staged'
        WINDOW alike AS (
            PARTITION BY {", ".join(dedup_keys)}
            ORDER BY {", ".join(field_cols)}, received_at, file_name, line_no
        )
    ) LEFT JOIN (SELECT DISTINCT * FROM ({QUARANTINE_SQL_BY_TABLE[f"staging_{feed}"]})) ON {join_condition}
    """


TRACE_EXPORT_LINES_SQL = f"""
WITH {STAGING_CTES},
     lines AS (FROM ({INGEST_STAGING_CSV_SQL}) JOIN export_lines USING (file_name, line_no, feed))
SELECT file_name, line_no, feed, 'malformed' AS outcome, status AS reasons,
       NULL AS kept_file_name, NULL AS kept_line_no
FROM lines WHERE status <> 'staged'
UNION ALL {" UNION ALL ".join(map(_trace_feed_sql, FEEDS))}
"""


def trace_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export line's load outcome, to trace dropped records by file and line."""
    warehouse = Warehouse(spark, data_dir)
    return tracing.trace_lines(
        warehouse["export_lines"], standard_channel_ids(warehouse["channels"])
    )


TRANSACTION_ID_GAPS_SQL = f"""
WITH serials AS (
    SELECT regexp_replace(id, '[0-9]+', '') AS series,
           regexp_replace(id, '[A-Z]*', '')::BIGINT AS number
    FROM (
        SELECT {sql.normalize_id("transaction_id")} AS id FROM staging_orders
        UNION ALL SELECT {sql.normalize_id("transaction_id")} FROM warehouse_orders
    )
    WHERE regexp_full_match(id, '[A-Z]*[0-9]{{1,18}}')
)
SELECT series, lag(number) OVER (PARTITION BY series ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing_ids,
       if(missing_ids > {deliveries.MAX_MISSING_IDS}, 'block_jump', 'lost_orders') AS gap_type
FROM serials
QUALIFY missing_ids > 0
"""


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs missing from both staging and the warehouse, to investigate upstream."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.transaction_id_gaps(
        warehouse["staging_orders"], warehouse["warehouse_orders"]
    )


DELIVERY_DRIFT_SQL = f"""
WITH binned AS (
    SELECT channel_name, is_new, unnest(['order_value', 'hour_of_day', 'weekday']) AS trait,
           unnest([
               sign(revenue) * floor(log2(200 * abs(revenue) + 1)),
               hour(order_timestamp),
               weekday(order_timestamp)
           ]) AS bin
    FROM (
        SELECT *, false AS is_new FROM warehouse_orders
        UNION ALL SELECT *, true FROM ({LOAD_ORDERS_SQL})
    ) JOIN channels USING (channel_id)
), shares AS (
    SELECT channel_name, trait,
           count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS new_rows,
           stored_rows / nullif(sum(stored_rows) OVER whole, 0) AS stored_share,
           new_rows / nullif(sum(new_rows) OVER whole, 0) AS new_share
    FROM binned GROUP BY channel_name, trait, bin
    WINDOW whole AS (PARTITION BY channel_name, trait)
)
SELECT channel_name, trait, sum(stored_rows)::BIGINT AS stored_orders,
       sum(new_rows)::BIGINT AS delivered_orders,
       sum(abs(new_share - stored_share)) / 2 AS shifted_share
FROM shares GROUP BY ALL
"""


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure value, hour and weekday distribution drift between staged and warehouse orders."""
    warehouse = Warehouse(spark, data_dir)
    validated_df = check_orders(
        warehouse["staging_orders"], standard_channel_ids(warehouse["channels"])
    )
    return deliveries.compute_distribution_drift(
        warehouse["warehouse_orders"],
        select_valid_rows(validated_df),
        warehouse["channels"],
    )
