"""Debugging queries that show the result of each cleaning or parsing step on raw values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.functions import parsing
from truetally.functions.channels import channel_name, paid_channel_name
from truetally.functions.text import strip_white_space, title_case
from truetally.plans.cleaning import alert_date
from truetally.queries import snippets as sql
from truetally.sources.warehouse import Warehouse

_TEXT_COLUMNS = ("transaction_id", "customer_id", "channel", "product")

TRIM_TEXT_COLUMNS_SQL = f"""
SELECT * REPLACE ({", ".join(f"{sql.stripped(name)} AS {name}" for name in _TEXT_COLUMNS)})
FROM staging_orders
"""


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with whitespace trimmed from the ID, channel and product columns."""
    staging_df = Warehouse(spark, data_dir)["staging_orders"]
    return staging_df.withColumns(
        {name: strip_white_space(name) for name in _TEXT_COLUMNS}
    )


TITLE_CASE_CHANNEL_SQL = f"""
SELECT transaction_id, channel, {sql.title_case(sql.stripped("channel"))} AS channel_clean
FROM staging_orders
"""


def title_case_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged order's channel, trimmed and title-cased as in the quality report."""
    channel_clean = title_case(strip_white_space("channel")).alias("channel_clean")
    return Warehouse(spark, data_dir)["staging_orders"].select(
        "transaction_id", "channel", channel_clean
    )


CANONICAL_ORDER_CHANNEL_SQL = f"""
SELECT *, {sql.channel_name("channel")} AS channel_name FROM staging_orders
"""


def canonical_order_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with the canonical channel name (null if unrecognized)."""
    staging_df = Warehouse(spark, data_dir)["staging_orders"]
    return staging_df.withColumn("channel_name", channel_name("channel"))


CANONICAL_SPEND_CHANNEL_SQL = f"""
SELECT *, {sql.paid_channel_name("channel")} AS channel_name FROM staging_spend
"""


def canonical_spend_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged spend with the canonical paid channel name (null if unrecognized)."""
    staging_df = Warehouse(spark, data_dir)["staging_spend"]
    return staging_df.withColumn("channel_name", paid_channel_name("channel"))


PARSE_TIMESTAMPS_SQL = f"""
SELECT *, {sql.parse_day_first_timestamp("order_timestamp")} AS order_timestamp_clean FROM staging_orders
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with the day-first timestamp parsed (null if invalid)."""
    parsed_timestamp = parsing.day_first_timestamp("order_timestamp")
    return Warehouse(spark, data_dir)["staging_orders"].withColumn(
        "order_timestamp_clean", parsed_timestamp
    )


PARSE_DATES_SQL = f"""
SELECT *, {sql.alert_date("alert_date")} AS alert_date_clean FROM staging_alerts
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged alerts with the day-first or ISO date parsed (null if invalid)."""
    staging_df = Warehouse(spark, data_dir)["staging_alerts"]
    return staging_df.withColumn("alert_date_clean", alert_date("alert_date"))


PARSE_MONEY_STRICT_SQL = (
    f"SELECT *, {sql.parse_money('revenue')} AS amount FROM staging_orders"
)


def parse_money_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with revenue parsed to exact cents as in the load (null if invalid)."""
    amount = parsing.money(F.trim("revenue"))
    return Warehouse(spark, data_dir)["staging_orders"].withColumn("amount", amount)


PARSE_MONEY_LENIENT_SQL = f"""
SELECT *, {sql.parse_lenient_number("revenue")} AS revenue_clean FROM staging_orders
"""


def parse_money_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders with revenue parsed as in the quality report, ignoring extra symbols."""
    amount = parsing.lenient_number(F.col("revenue"))
    return Warehouse(spark, data_dir)["staging_orders"].withColumn(
        "revenue_clean", amount
    )


PARSE_YES_FLAG_SQL = f"""
SELECT *, {sql.yes_flag("old_alert")} AS old_alert_flag FROM staging_alerts
"""


def parse_yes_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged alerts with `old_alert` parsed as 1 or 0."""
    flag = parsing.yes_flag("old_alert")
    return Warehouse(spark, data_dir)["staging_alerts"].withColumn(
        "old_alert_flag", flag
    )
