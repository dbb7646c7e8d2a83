"""Row numbers, running totals and lag without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truetally.operators.frames import literal_rows
from truetally.operators.skew import split_hot_keys
from truetally.schemas import LONG, columns
from truetally.sources.scratch import materialize


def salted_sort(stored_df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a file-backed DataFrame, salting the sort key so skewed values can span partitions."""
    salted = stored_df.withColumn("_position", F.monotonically_increasing_id())
    return salted.orderBy(*order, "_position").drop("_position")


def with_row_numbers(
    df: DataFrame, output_col: str, start: int = 1, only: Column | None = None
) -> DataFrame:
    """Prepend a column of consecutive row numbers that follows the existing row order.

    Rows are not shuffled: each partition is offset by the row count of the preceding partitions.
    Positions are materialized first, so task retries cannot produce duplicate numbers. If `only`
    is given, rows that match it are numbered in arbitrary order and the rest get null.
    """
    position = F.monotonically_increasing_id()
    if only is not None:
        df = df.sortWithinPartitions(only.desc())
        position = F.when(only, position)
    indexed = materialize(
        df.withColumns({"_task": F.spark_partition_id(), "_position": position})
    )
    eligible = indexed.dropna(subset="_position")
    partition_stats = (
        eligible.groupBy("_task").agg(F.count("*"), F.min("_position")).collect()
    )

    offsets, next_number = [], start
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets.append((partition_id, next_number - first_position))
        next_number += row_count
    offsets_df = literal_rows(
        df.sparkSession, offsets, columns(_task=LONG, _shift=LONG)
    )
    return indexed.join(F.broadcast(offsets_df), "_task", "left").select(
        (F.col("_position") + F.col("_shift")).alias(output_col), *df.columns
    )


def next_free_id(df: DataFrame, id_col: str) -> int:
    """Return the smallest positive id greater than every value in `id_col`."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0) + 1


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: str,
    value_col: str | None = None,
) -> DataFrame:
    """Add the `running_total` and `key_total` of `value_col` (or the row count) per non-null key.

    `bucket` must split each key's rows into bounded-size ranges that are consecutive in `order`.
    Buckets are summed in separate tasks, and only their subtotals are combined.
    """
    amount = F.lit(1) if value_col is None else F.col(value_col)
    bucketed = df.withColumn("_block", bucket)
    bucket_keys = [*keys, "_block"]
    key_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *bucket_keys,
            (
                F.sum("_total").over(key_window.orderBy("_block")) - F.col("_total")
            ).alias("_offset"),
            F.sum("_total").over(key_window).alias("key_total"),
        )
    )
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, bucket_keys, "left").select(
        *df.columns,
        (F.col("_offset") + F.sum(amount).over(running_window)).alias("running_total"),
        "key_total",
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Pair each distinct row with the preceding row for its key, as the struct `previous`.

    Only the `keys` and `order` columns are kept, and each key's first row is dropped. Cold keys
    use a window. Hot keys use a distributed sort and a self-join on row number.
    """
    sort_key = F.struct(*order)
    group_key = F.struct(*keys)

    def lag_with_window(cold: DataFrame) -> DataFrame:
        previous = F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
        return cold.withColumn("previous", previous).filter(
            F.col("previous") != sort_key
        )

    def lag_with_self_join(hot: DataFrame) -> DataFrame:
        numbered = with_row_numbers(hot.distinct().orderBy(*keys, *order), "_number")
        lagged = numbered.select(
            (F.col("_number") + 1).alias("_number"),
            group_key.alias("_key"),
            sort_key.alias("previous"),
        )
        joined = numbered.join(lagged, "_number").filter(F.col("_key") == group_key)
        return joined.drop("_number", "_key")

    return split_hot_keys(df.select(*keys, *order), keys).apply(
        lag_with_window, lag_with_self_join
    )
