"""Streaming data quality checks for staged rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.operators.duplicates import dedup_digest
from truetally.operators.frames import explode_matches
from truetally.plans.quality_log import (
    DUPLICATE_ISSUE_TYPE,
    ORDERS_LOG_SPEC,
    SPEND_LOG_SPEC,
    TableLogSpec,
)
from truetally.plans.quality_rules import row_rules, standardize_orders
from truetally.sources.warehouse import Warehouse
from truetally.streaming.runner import start


def start_issue_counts(
    staged: DataFrame,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain row rule violation counts per order date and issue type in `live_issue_counts`.

    An order is future-dated if it is after `as_of`, which defaults to the batch timestamp. The
    outlier rule is excluded because its result for a row could change with every later row.
    """
    now = timestamp_ntz_literal(as_of) if as_of else F.localtimestamp()
    rules = [rule for rule in row_rules(now) if rule.issue_type != "revenue_outlier"]
    cases = [(rule.applies, F.lit(rule.issue_type)) for rule in rules]
    counts = (
        explode_matches(standardize_orders(staged), "issue_type", cases)
        .groupBy(F.to_date("order_timestamp_clean").alias("order_date"), "issue_type")
        .agg(F.count("*").alias("n"))
    )
    table_name = "live_issue_counts"
    return start(
        counts, warehouse, table_name, warehouse.table(table_name).upsert, every
    )


def start_quality_log(
    staged_orders: DataFrame,
    staged_spend: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain log entry counts per duplicate group and issue type in `live_quality_log`."""
    rows = _select_log_columns(staged_orders, ORDERS_LOG_SPEC).union(
        _select_log_columns(staged_spend, SPEND_LOG_SPEC)
    )
    row_counts = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    duplicate_entry = F.struct(
        F.lit(DUPLICATE_ISSUE_TYPE).alias("issue_type"),
        (F.col("copies") - 1).alias("entries"),
    )
    suspect_entry = F.struct(
        F.col("suspected").alias("issue_type"), F.col("copies").alias("entries")
    )
    entries = explode_matches(
        row_counts,
        "entry",
        [
            (F.col("copies") > 1, duplicate_entry),
            (F.isnotnull("suspected"), suspect_entry),
        ],
    ).select(
        "source_table",
        "entry.issue_type",
        "row_identifier",
        "row_digest",
        "entry.entries",
    )
    table_name = "live_quality_log"
    return start(
        entries,
        warehouse,
        table_name,
        warehouse.table(table_name).upsert,
        every,
        large_state=True,
    )


def count_entries_per_identifier(warehouse: Warehouse) -> DataFrame:
    """Sum the live quality log's `entries` by source table, issue type and lowercase identifier."""
    log = warehouse.table("live_quality_log").read()
    return log.groupBy("source_table", "issue_type", "row_identifier").agg(
        F.sum("entries").alias("entries")
    )


def _select_log_columns(staged: DataFrame, spec: TableLogSpec) -> DataFrame:
    """Select the columns needed for the quality log. Duplicate rows match on all of them."""
    return staged.select(
        F.lit(spec.name).alias("source_table"),
        F.lower(spec.identifier()).alias("row_identifier"),
        dedup_digest(staged).alias("row_digest"),
        F.when(spec.is_suspect(), spec.issue_type).alias("suspected"),
    )
