"""Exact medians of monetary amounts, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.operators.numbering import running_total
from truetally.sources.scratch import materialize

# A bucket holds at most 100,000 distinct amounts, and a money column has at most 200,000 buckets.
_BUCKET_WIDTH = 1000


def exact_medians(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Materialize the count `n` and `median` of non-null amounts for each non-null key.

    Spark's built-in `median` collects each group's values in one task's memory. This builds a
    histogram of the amounts instead and finds the middle ranks from its cumulative counts.
    """
    histogram = materialize(
        df.dropna(subset=[*keys, amount_col])
        .groupBy(*keys, amount_col)
        .agg(F.count("*").alias("_rows"))
    )
    ranked = running_total(
        histogram, keys, F.floor(F.col(amount_col) / _BUCKET_WIDTH), amount_col, "_rows"
    )
    last_rank = F.col("running_total")
    has_middle_rank = F.col("key_total").between(
        2 * (last_rank - F.col("_rows")), 2 * last_rank
    )
    return materialize(
        ranked.filter(has_middle_rank)
        .groupBy(*keys, F.col("key_total").alias("n"))
        .agg(F.avg(amount_col).cast("decimal(11,3)").alias("median"))
    )
