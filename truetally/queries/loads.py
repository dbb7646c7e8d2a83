"""Queries that clean the staging tables and load them into a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.domain import CHANNEL_IDS
from truetally.jobs import build, load, merge
from truetally.jobs.steps import load_id_for
from truetally.operators.constraints import violation_counts
from truetally.operators.duplicates import deduplicate_rows
from truetally.operators.frames import union_all
from truetally.operators.numbering import with_row_numbers, salted_sort
from truetally.plans import cleaning
from truetally.plans.channels import standard_channel_ids
from truetally.queries import snippets as sql
from truetally.queries.defaults import AS_OF, open_warehouses
from truetally.schemas import STAGING_ALERTS, STAGING_ORDERS, STAGING_SPEND
from truetally.sources.warehouse import Warehouse

RANKED_ORDERS = sql.rank_duplicates("staging_orders", STAGING_ORDERS.names)
RANKED_SPEND = sql.rank_duplicates("staging_spend", STAGING_SPEND.names)

DEDUP_ORDERS_SQL = f"SELECT * EXCLUDE (copy_no) FROM {RANKED_ORDERS} WHERE copy_no = 1"


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged orders and add each row's occurrence count."""
    return deduplicate_rows(Warehouse(spark, data_dir)["staging_orders"])


DEDUP_SPEND_SQL = f"SELECT * EXCLUDE (copy_no) FROM {RANKED_SPEND} WHERE copy_no = 1"


def dedup_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged spend and add each row's occurrence count."""
    return deduplicate_rows(Warehouse(spark, data_dir)["staging_spend"])


def _validate_staging_table(warehouse: Warehouse, feed: str) -> DataFrame:
    """Validate a staging table using the `channels` table, or the default channels if absent."""
    channel_ids = (
        standard_channel_ids(warehouse["channels"])
        if "channels" in warehouse
        else CHANNEL_IDS
    )
    return cleaning.CHECKS[feed](warehouse[f"staging_{feed}"], channel_ids)


_KNOWN_CHANNELS = "(SELECT known.channel_name FROM channels AS known)"

VALIDATED_ORDERS = f"""(
    SELECT *, {sql.parse_day_first_timestamp("order_timestamp")} AS ordered_at,
           {sql.channel_name("channel")} AS channel_name, {sql.parse_money("revenue")} AS amount,
           concat_ws(',',
               CASE WHEN count(transaction_id) OVER (PARTITION BY lower(transaction_id)) > 1
                    THEN 'duplicate_key' END,
               if(length(transaction_id) <= 20, NULL, 'bad_transaction_id'),
               if(length(customer_id) <= 20, NULL, 'bad_customer_id'),
               if(ordered_at IS NULL, 'bad_timestamp', NULL),
               if(channel_name IN {_KNOWN_CHANNELS}, NULL, 'unknown_channel'),
               if(amount IS NULL AND trim(revenue, ' ') <> '', 'bad_revenue', NULL),
               if(length(trim(product, ' ')) <= 100, NULL, 'bad_product')
           ) AS reasons
    FROM ({DEDUP_ORDERS_SQL})
)"""

VALIDATED_SPEND = f"""(
    SELECT *, {sql.parse_day_first_date("spend_date")} AS day,
           {sql.paid_channel_name("channel")} AS channel_name,
           {sql.parse_money("raw_spend")} AS raw, {sql.parse_money("net_spend")} AS net,
           concat_ws(',',
               if(day IS NULL, 'bad_date', NULL),
               if(channel_name IN {_KNOWN_CHANNELS}, NULL, 'not_paid_channel'),
               if(length(trim(campaign_name, ' ')) <= 100, NULL, 'bad_campaign'),
               if(raw IS NULL, 'bad_raw_spend', NULL),
               if(net IS NULL, 'bad_net_spend', NULL),
               if(raw < 0 OR net < 0, 'negative_spend', NULL)
           ) AS reasons
    FROM ({DEDUP_SPEND_SQL})
)"""

VALIDATED_ALERTS = f"""(
    SELECT *, {sql.alert_date("alert_date")} AS day, {sql.channel_name("channel")} AS channel_name,
           {sql.parse_money("current_period_value")} AS claimed,
           {sql.parse_money("comparison_period_value")} AS compared,
           concat_ws(',',
               if(day IS NULL, 'bad_date', NULL),
               if(channel_name IN {_KNOWN_CHANNELS}, NULL, 'unknown_channel'),
               if(length(trim(metric, ' ')) <= 30, NULL, 'bad_metric'),
               if(claimed IS NULL, 'bad_current_value', NULL),
               if(compared IS NULL, 'bad_comparison_value', NULL)
           ) AS reasons
    FROM staging_alerts
)"""

LOAD_ORDERS_SQL = f"""
SELECT transaction_id, customer_id, ordered_at AS order_timestamp, channel_id, amount AS revenue,
       trim(product, ' ') AS product
FROM {VALIDATED_ORDERS} JOIN channels USING (channel_name)
WHERE reasons = ''
"""


def load_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate, cast and validate staged orders, then write the clean table."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    inputs = source["staging_orders"], source["channels"]
    return load.load_orders(*inputs, target, load_id_for(*inputs), strict)


# Surrogate key assignment order is unspecified, so the SQL for these tables omits the keys.
LOAD_SPEND_SQL = f"""
SELECT day AS spend_date, channel_id, trim(campaign_name, ' ') AS campaign_name,
       raw AS raw_spend, net AS net_spend
FROM {VALIDATED_SPEND} JOIN channels USING (channel_name)
WHERE reasons = ''
"""


def load_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Deduplicate, cast and validate staged spend, then write valid rows with surrogate keys."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    inputs = source["staging_spend"], source["channels"]
    return load.load_spend(*inputs, target, load_id_for(*inputs), strict)


LOAD_ALERTS_SQL = f"""
SELECT day AS alert_date, channel_id, trim(metric, ' ') AS metric,
       {sql.yes_flag("old_alert")} AS old_alert,
       claimed AS current_period_value, compared AS comparison_period_value
FROM {VALIDATED_ALERTS} JOIN channels USING (channel_name)
WHERE reasons = ''
"""


def load_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Cast and validate staged alerts, then write valid rows with surrogate keys."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    inputs = source["staging_alerts"], source["channels"]
    return load.load_alerts(*inputs, target, load_id_for(*inputs), strict)


QUARANTINE_ORDERS_SQL = f"""
SELECT {", ".join(STAGING_ORDERS.names)}, reasons FROM {VALIDATED_ORDERS} WHERE reasons <> ''
"""


def quarantine_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged orders with all their rejection reasons."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    return load.quarantine(_validate_staging_table(source, "orders"), "orders", target)


QUARANTINE_SPEND_SQL = f"""
SELECT {", ".join(STAGING_SPEND.names)}, reasons FROM {VALIDATED_SPEND} WHERE reasons <> ''
"""


def quarantine_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged spend rows with all their rejection reasons."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    return load.quarantine(_validate_staging_table(source, "spend"), "spend", target)


QUARANTINE_ALERTS_SQL = f"""
SELECT {", ".join(STAGING_ALERTS.names)}, reasons FROM {VALIDATED_ALERTS} WHERE reasons <> ''
"""


def quarantine_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid staged alerts with all their rejection reasons."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    return load.quarantine(_validate_staging_table(source, "alerts"), "alerts", target)


QUARANTINE_SQL_BY_TABLE = {
    "staging_orders": QUARANTINE_ORDERS_SQL,
    "staging_spend": QUARANTINE_SPEND_SQL,
    "staging_alerts": QUARANTINE_ALERTS_SQL,
}

ENFORCE_CONSTRAINTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, reason, count(*) AS row_count
    FROM (SELECT unnest(string_split(reasons, ',')) AS reason FROM ({quarantine_sql})) GROUP BY reason
    """ for table, quarantine_sql in QUARANTINE_SQL_BY_TABLE.items())


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the loads and count the rows each constraint would reject."""
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        violation_counts(_validate_staging_table(warehouse, feed)).select(
            F.lit(f"staging_{feed}").alias("source_table"), "*"
        )
        for feed in cleaning.CHECKS
    )


WRITE_CLEAN_TABLE_SQL = f"""
SELECT * FROM warehouse_orders
UNION ALL
SELECT * FROM ({LOAD_ORDERS_SQL})
WHERE lower(transaction_id) NOT IN (SELECT lower(transaction_id) FROM warehouse_orders)
"""


def write_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append valid staged orders to a copy of the warehouse orders, quarantining ID conflicts."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    inputs = source["staging_orders"], source["channels"]
    return merge.insert_orders(
        source["warehouse_orders"], *inputs, target, load_id_for(*inputs)
    )


ASSIGN_SURROGATE_KEY_SQL = f"""
SELECT row_number() OVER (
           ORDER BY {", ".join(f"{name} NULLS FIRST" for name in STAGING_SPEND.names)}
       ) AS row_id, *
FROM staging_spend
"""


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 1-based row ID to staged spend, which has no natural key, ordering by all columns."""
    staging_df = Warehouse(spark, data_dir)["staging_spend"]
    return with_row_numbers(salted_sort(staging_df, *staging_df.columns), "row_id")


_ROW_COUNT_SOURCES = {
    "staging_orders": "staging_orders",
    "staging_spend": "staging_spend",
    "staging_alerts": "staging_alerts",
    "orders": f"({LOAD_ORDERS_SQL})",
    "spend": f"({LOAD_SPEND_SQL})",
    "alerts": f"({LOAD_ALERTS_SQL})",
}

BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS tbl, count(*) AS row_count FROM {relation}"
    for table, relation in _ROW_COUNT_SOURCES.items()
)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Log, load and audit all staging tables into a new warehouse, and reconcile the row counts."""
    return build.build_warehouse(*open_warehouses(spark, data_dir, output_dir), as_of)
