"""Incrementally update the daily reports from streams of typed orders, spend and alerts.

Each input is either an append-only stream or a change feed. Revenue and ROAS apply a feed's
corrections by subtracting retracted rows from the daily totals. Alerts are never retracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from truetally.functions.metrics import roas, total
from truetally.jobs.changes import ADDED
from truetally.plans import alerts as alert_plans
from truetally.plans.channels import sum_by_channel_name, with_channel_name
from truetally.sources.scratch import cached
from truetally.sources.warehouse import Warehouse
from truetally.streaming.runner import start


def change_sign(stream: DataFrame) -> Column:
    """Return 1 for inserts and -1 for retractions. Append-only streams always yield 1."""
    if "change" not in stream.columns:
        return F.lit(1)
    return F.when(F.col("change") == ADDED, 1).otherwise(-1)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if it has been seen at only one batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_daily_revenue(
    orders: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain revenue per day and channel in `live_daily_revenue`, ignoring exact duplicates."""
    table_name = "live_daily_revenue"
    key_columns = ["order_date", "channel_name"]
    table = warehouse.table(table_name).with_bookkeeping()

    def write_batch(batch_df: DataFrame, label: str) -> None:
        by_channel_id = batch_df.groupBy("order_date", "channel_id").agg(*_order_sums())
        with cached(
            sum_by_channel_name(by_channel_id, channels, ["order_date"])
        ) as deltas:
            existing_totals = table.read().join(deltas, key_columns, "left_semi")
            daily_totals = (
                existing_totals.unionByName(deltas)
                .groupBy(key_columns)
                .agg(*_order_sums())
            )
            daily_totals = daily_totals.withColumn("total_revenue", _revenue_or_null())
            table.upsert(daily_totals, label, remove=F.col("order_count") == 0)

    # Keep a digest in the deduplication state instead of each order's string values.
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*_columns_as_strings(orders))), 256)
    ).alias("digest")
    deduplicated = deduplicate_stream(orders.select(digest, *_order_deltas(orders)))
    return start(
        deduplicated, warehouse, table_name, write_batch, every, large_state=True
    )


def start_daily_roas(
    orders: DataFrame,
    spend: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ROAS per day and channel in `live_daily_roas`, whether orders or spend arrive first.

    The streams are unioned rather than joined, so the state is one small row per channel and day.
    """
    sign = change_sign(spend)
    table_name = "live_daily_roas"
    spend_deltas = spend.select(
        F.col("spend_date").alias("order_date"),
        "channel_id",
        (sign * F.col("net_spend")).alias("net_spend"),
        sign.alias("spend_rows"),
    )
    deltas = orders.select(_order_deltas(orders)).unionByName(
        spend_deltas, allowMissingColumns=True
    )
    spend_sums = total("net_spend").alias("total_net_spend"), F.sum("spend_rows").alias(
        "spend_rows"
    )
    daily_roas = (
        with_channel_name(deltas, channels)
        .groupBy("order_date", "channel_name")
        .agg(*_order_sums(), *spend_sums)
        .dropna(subset=["order_count", "spend_rows"])
        .withColumn("total_revenue", _revenue_or_null())
        .withColumn("roas", roas("total_revenue", "total_net_spend"))
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        missing_orders_or_spend = F.least("order_count", "spend_rows") == 0
        warehouse.table(table_name).upsert(
            batch_df, label, remove=missing_orders_or_spend
        )

    return start(daily_roas, warehouse, table_name, write_batch, every)


def start_alert_context(
    alerts: DataFrame,
    orders: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich each new alert with its channel's daily sales and append it to `live_alert_context`.

    `orders` is a static DataFrame, aggregated once when the stream starts rather than per batch.
    """
    table_name = "live_alert_context"
    daily_sales = alert_plans.aggregate_daily_sales(orders)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.table(table_name).append(
            alert_plans.enrich_with_daily_sales(batch_df, daily_sales, channels), label
        )

    return start(
        alerts.filter(change_sign(alerts) > 0),
        warehouse,
        table_name,
        write_batch,
        every,
    )


def _columns_as_strings(df: DataFrame) -> list[Column]:
    """Cast all columns to strings, since `to_json` would truncate timestamps to milliseconds."""
    return [F.col(name).cast("string").alias(name) for name in df.columns]


def _order_deltas(orders: DataFrame) -> list[Column]:
    """Return each order's grouping keys and signed contributions to the daily totals."""
    sign = change_sign(orders)
    return [
        F.to_date("order_timestamp").alias("order_date"),
        F.col("channel_id"),
        (sign * F.col("revenue")).alias("total_revenue"),
        sign.alias("order_count"),
        F.when(F.isnull("revenue"), 0).otherwise(sign).alias("known_orders"),
    ]


def _order_sums() -> list[Column]:
    counts = [F.sum(name).alias(name) for name in ("order_count", "known_orders")]
    return [total("total_revenue").alias("total_revenue"), *counts]


def _revenue_or_null() -> Column:
    """Return daily revenue, or null if no orders with non-null revenue remain after retractions."""
    return F.when(F.col("known_orders") > 0, F.col("total_revenue"))
