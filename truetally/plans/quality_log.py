"""Build data quality log entries for a load, and reports over the log."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truetally.functions.calendar import month_label, month_start
from truetally.functions.metrics import sum_or_zero
from truetally.functions.parsing import money
from truetally.functions.text import is_blank
from truetally.operators.duplicates import dedup_columns, find_duplicate_candidates
from truetally.operators.frames import union_all
from truetally.operators.skew import join_skewed_lookup, repeat_rows
from truetally.plans.channels import sum_by_channel_name

DUPLICATE_ISSUE_TYPE = "exact_duplicate"
DUPLICATE_DETAIL = "An equal row was delivered too; only one of them is loaded."


@dataclass(frozen=True)
class TableLogSpec:
    """The check a load logs for one staging table, in addition to dropped duplicates.

    Attributes:
        identified_by: the table's leading columns, which identify a row in the log.
        is_suspect: builds the condition under which a row is logged as `issue_type`.
    """

    name: str
    identified_by: Sequence[str]
    issue_type: str
    detail: str
    is_suspect: Callable[[], Column]

    def identifier(self) -> Column:
        """Concatenate the raw identifier columns with `|`; null if any of them is null."""
        parts = [
            part for name in self.identified_by for part in (F.lit("|"), F.col(name))
        ]
        return F.concat(*parts[1:]).alias("row_identifier")


ORDERS_LOG_SPEC = TableLogSpec(
    name="staging_orders",
    identified_by=["transaction_id"],
    issue_type="null_revenue",
    detail="The order has no amount; it counts as an order but adds no revenue.",
    is_suspect=lambda: is_blank("revenue"),
)
SPEND_LOG_SPEC = TableLogSpec(
    name="staging_spend",
    identified_by=["spend_date", "channel", "campaign_name"],
    issue_type="zero_spend_suspicious",
    detail="The raw spend is zero; either the campaign stood still or its cost was lost.",
    is_suspect=lambda: money(F.trim("raw_spend")) == 0,
)


def _build_log_entries(
    df: DataFrame, table: TableLogSpec, issue_type: str, detail: str
) -> DataFrame:
    return df.select(
        F.lit(table.name).alias("source_table"),
        F.lit(issue_type).alias("issue_type"),
        table.identifier(),
        F.lit(detail).alias("detail"),
    )


def suspect_entries(staged: DataFrame, table: TableLogSpec) -> DataFrame:
    """Return one log entry per staged row matching `table.is_suspect`, including duplicates."""
    return _build_log_entries(
        staged.filter(table.is_suspect()), table, table.issue_type, table.detail
    )


def duplicate_entries(staged: DataFrame, table: TableLogSpec) -> DataFrame:
    """Return one log entry per dropped duplicate, using that row's raw identifier.

    Subtracts the retained row count from the total row count per identifier, which avoids ranking
    each duplicate group in a single task.
    """
    id_cols = table.identified_by
    candidates = find_duplicate_candidates(staged, id_cols)
    retained_ids = candidates.groupBy(dedup_columns(candidates)).agg(
        F.min(F.struct(*id_cols)).alias("_id")
    )
    count_deltas = candidates.select(*id_cols, F.lit(1).alias("surplus")).unionByName(
        retained_ids.select("_id.*", F.lit(-1).alias("surplus"))
    )
    dropped_counts = count_deltas.groupBy(*id_cols).agg(
        F.sum("surplus").alias("surplus")
    )
    return _build_log_entries(
        repeat_rows(dropped_counts, "surplus"),
        table,
        DUPLICATE_ISSUE_TYPE,
        DUPLICATE_DETAIL,
    )


def build_load_log_entries(
    staged_orders: DataFrame, staged_spend: DataFrame
) -> DataFrame:
    """Build all log entries for one load, before ids and timestamps are assigned."""
    return union_all(
        build_entries(staged, table)
        for staged, table in [
            (staged_orders, ORDERS_LOG_SPEC),
            (staged_spend, SPEND_LOG_SPEC),
        ]
        for build_entries in (duplicate_entries, suspect_entries)
    )


def summarize_log(log: DataFrame) -> DataFrame:
    """Count log entries per issue type across all loads and tables."""
    return log.groupBy("issue_type").agg(F.count("*").alias("flagged_rows"))


def daily_issue_trend(log: DataFrame) -> DataFrame:
    """Count entries per day, table and issue type, with the change since it was last logged."""
    daily_counts = (
        log.filter(F.col("logged_at").isNotNull())
        .groupBy(F.to_date("logged_at").alias("log_date"), "source_table", "issue_type")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(F.lower("row_identifier")).alias("identifiers"),
        )
    )
    window = Window.partitionBy("source_table", "issue_type").orderBy("log_date")
    return daily_counts.withColumns(
        {
            "previous_date": F.lag("log_date").over(window),
            "entries_change": F.col("entries") - F.lag("entries").over(window),
        }
    )


def flagged_revenue_exposure(
    orders: DataFrame, log: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return order counts and revenue per month and channel, both total and flagged in the log."""
    flagged_ids = (
        log.filter(F.col("source_table") == ORDERS_LOG_SPEC.name)
        .select(F.lower("row_identifier").alias("id"), F.lit(True).alias("flagged"))
        .distinct()
    )
    keyed_orders = orders.withColumn("id", F.lower("transaction_id"))
    totals = (
        join_skewed_lookup(keyed_orders, flagged_ids, ["id"], "left")
        .groupBy(month_start("order_timestamp").alias("month"), "channel_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count("flagged").alias("flagged_orders"),
            sum_or_zero("revenue").alias("total_revenue"),
            sum_or_zero(F.when(F.col("flagged"), F.col("revenue"))).alias(
                "flagged_revenue"
            ),
        )
    )
    channel_totals = sum_by_channel_name(totals, channels, ["month"])
    return channel_totals.withColumn("month", month_label("month"))
