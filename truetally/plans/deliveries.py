"""Batch-level completeness and drift checks for issues that row-level validation cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from truetally.domain import MIN_VALID_TIMESTAMP
from truetally.functions.calendar import timestamp_ntz_literal
from truetally.functions.channels import channel_name
from truetally.functions.metrics import sum_or_zero
from truetally.functions.parsing import day_first_timestamp, money
from truetally.functions.text import normalized_id
from truetally.operators.duplicates import dedup_columns
from truetally.operators.frames import union_all
from truetally.operators.numbering import with_previous_row
from truetally.plans.channels import sum_by_channel_name
from truetally.plans.exports import parse_lines, staging_rows
from truetally.sources.scratch import materialize

MAX_MISSING_IDS = 100_000

_SERIAL_ID_PATTERN = r"\A([A-Z]*)([0-9]{1,18})\z"
_BLOCK_BITS = 14


def arrival_lag(lines: DataFrame) -> DataFrame:
    """Compute the distribution of days from an order to its first export, per channel.

    `arrived_share` is the fraction of orders received within `lag_days`, which indicates how long
    to wait for late-arriving data. Every distinct order is counted: unrecognized channels fall
    under `Unknown`, and implausible timestamps get a null lag that never counts as arrived.
    """
    exported = staging_rows(
        parse_lines(lines.filter("feed = 'orders'")), "orders", "received_at"
    )
    first_arrivals = exported.groupBy(dedup_columns(exported.drop("received_at"))).agg(
        F.min("received_at").alias("received_at")
    )
    ordered_at = day_first_timestamp("order_timestamp")
    is_plausible = ordered_at.between(
        timestamp_ntz_literal(MIN_VALID_TIMESTAMP), F.col("received_at")
    )
    lags = first_arrivals.groupBy(
        F.coalesce(channel_name("channel"), F.lit("Unknown")).alias("channel_name"),
        F.when(is_plausible, F.datediff("received_at", ordered_at)).alias("lag_days"),
    ).agg(
        F.count("*").alias("order_count"),
        sum_or_zero(money(F.trim("revenue"))).alias("revenue"),
    )
    channel_window = Window.partitionBy("channel_name")
    cumulative_count = F.sum("order_count").over(
        channel_window.orderBy(F.asc_nulls_last("lag_days"))
    )
    arrived_count = F.when(F.isnotnull("lag_days"), cumulative_count)
    return lags.withColumn(
        "arrived_share", arrived_count / F.sum("order_count").over(channel_window)
    )


def transaction_id_gaps(
    *orders: DataFrame, max_missing_ids: int = MAX_MISSING_IDS
) -> DataFrame:
    """Find ranges of sequence numbers missing from all the given order tables, per id series.

    A series is the ids with the same letter prefix before their digits; other formats are ignored.
    `gap_type` is `lost_orders`, or `block_jump` for gaps larger than `max_missing_ids`, where the
    source has more likely switched to a new block of ids.
    """
    transaction_id = normalized_id("transaction_id")
    ids = union_all(table.select("transaction_id") for table in orders)
    serial_ids = ids.filter(transaction_id.rlike(_SERIAL_ID_PATTERN)).select(
        F.regexp_extract(transaction_id, _SERIAL_ID_PATTERN, 1).alias("series"),
        F.regexp_extract(transaction_id, _SERIAL_ID_PATTERN, 2)
        .try_cast("long")
        .alias("number"),
    )
    # Find gaps within each block of numbers, then across the boundaries of adjacent blocks.
    with_block = serial_ids.withColumn("block", F.shiftright("number", _BLOCK_BITS))
    block_window = Window.partitionBy("series", "block").orderBy("number")
    within_blocks = (
        with_block.distinct()
        .withColumn("before", F.lag("number").over(block_window))
        .drop("block")
    )
    block_bounds = with_block.groupBy("series", "block").agg(
        F.min("number").alias("number"), F.max("number").alias("last")
    )
    across_blocks = with_previous_row(
        materialize(block_bounds), ["series"], ["number", "last"]
    )
    number = F.col("number")
    previous_number = F.col("before")
    is_jump = F.col("missing_ids") > max_missing_ids
    return (
        within_blocks.union(across_blocks.select("series", "number", "previous.last"))
        .filter(number > previous_number + 1)
        .select(
            "series",
            (previous_number + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous_number - 1).alias("missing_ids"),
        )
        .withColumn("gap_type", F.when(is_jump, "block_jump").otherwise("lost_orders"))
    )


def compute_distribution_drift(
    stored: DataFrame, incoming: DataFrame, channels: DataFrame
) -> DataFrame:
    """Measure drift between cleaned incoming orders and stored orders, per channel and feature.

    `shifted_share` is the total variation distance: the fraction of the batch that would have to
    change bins to match history. It spikes when amounts arrive in cents or timestamps in another
    time zone, even though every row is valid. It is null unless both sides have orders.
    """
    cents = (F.col("revenue") * 100).cast("long")
    features = {
        "order_value": F.signum(cents) * F.length(F.bin(F.abs(cents))),
        "hour_of_day": F.hour("order_timestamp"),
        "weekday": F.weekday("order_timestamp"),
    }
    bins = [
        F.struct(F.lit(name).alias("trait"), value.cast("int").alias("bin"))
        for name, value in features.items()
    ]
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    counts = (
        combined.select("channel_id", "is_new", F.inline(F.array(*bins)))
        .groupBy("channel_id", "trait", "bin")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )

    feature_window = Window.partitionBy("channel_name", "trait")
    old_share, new_share = (
        F.try_divide(side, F.sum(side).over(feature_window)) for side in ("old", "new")
    )
    return (
        sum_by_channel_name(counts, channels, ["trait", "bin"])
        .withColumn("difference", F.abs(new_share - old_share))
        .groupBy("channel_name", "trait")
        .agg(
            F.sum("old").alias("stored_orders"),
            F.sum("new").alias("delivered_orders"),
            (F.sum("difference") / 2).alias("shifted_share"),
        )
    )
