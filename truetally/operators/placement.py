"""Repartitioning before a partitioned write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_for_write(
    df: DataFrame, partition_col: str, min_rows_per_task: int | None
) -> DataFrame:
    """Rebalance by a low-cardinality partition column to avoid small files.

    If `min_rows_per_task` is set, a value skips the shuffle when its tasks average at least that
    many rows of it. `df` is then evaluated more than once, so it must be deterministic.
    """
    skip_values = []
    if min_rows_per_task:
        task_counts = (
            df.select(partition_col)
            .dropna()
            .groupBy(partition_col, F.spark_partition_id())
            .count()
        )
        avg_counts = task_counts.groupBy(partition_col).agg(
            F.avg("count").alias("rows")
        )
        skip_values = [
            row[0]
            for row in avg_counts.filter(F.col("rows") >= min_rows_per_task).collect()
        ]
    if not skip_values:
        return df.hint("rebalance", partition_col)
    skip_shuffle = F.col(partition_col).isin(skip_values).eqNullSafe(True)
    return df.filter(skip_shuffle).union(
        df.filter(~skip_shuffle).hint("rebalance", partition_col)
    )
