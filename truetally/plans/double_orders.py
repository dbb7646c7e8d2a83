"""Detect checkouts resubmitted under a new id, which exact deduplication misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.domain import RESUBMISSION_SECONDS
from truetally.functions.calendar import SECONDS_PER_DAY, clock_seconds
from truetally.functions.text import normalized_id
from truetally.operators.numbering import with_previous_row
from truetally.plans.customers import customer_orders
from truetally.schemas import ORDERS


def normalize_checkouts(orders: DataFrame) -> DataFrame:
    """Filter to orders with a customer and product, and normalize their ids and product names."""
    return (
        customer_orders(orders)
        .filter(F.col("product").isNotNull())
        .withColumns(
            {
                "transaction_id": normalized_id("transaction_id"),
                "product": F.lower("product"),
            }
        )
    )


def find_suspected_duplicates(
    orders: DataFrame, max_gap_seconds: int = RESUBMISSION_SECONDS
) -> DataFrame:
    """Find orders placed shortly after one with the same customer, channel, product and amount."""
    seconds = clock_seconds(F.col("order_timestamp"))
    order_day = F.floor(seconds / SECONDS_PER_DAY).cast("int")
    last_day = F.floor((seconds + max_gap_seconds) / SECONDS_PER_DAY).cast("int")
    # Partition by day. An order just before midnight is replicated into the next day's partition,
    # where it only serves as a predecessor.
    by_day = normalize_checkouts(
        orders.filter(F.col("revenue").isNotNull())
    ).withColumn("day", F.explode(F.sequence(order_day, last_day)))
    pairs = with_previous_row(
        by_day,
        keys=["customer_id", "channel_id", "product", "revenue", "day"],
        order=["order_timestamp", "transaction_id"],
    )
    previous_id = F.col("previous.transaction_id")
    gap = seconds - clock_seconds(F.col("previous.order_timestamp"))
    return pairs.filter(
        (F.col("day") == order_day)
        & (previous_id != F.col("transaction_id"))
        & (gap <= max_gap_seconds)
    ).select(
        *ORDERS.names,
        previous_id.alias("previous_transaction_id"),
        gap.cast("long").alias("gap_seconds"),
    )
