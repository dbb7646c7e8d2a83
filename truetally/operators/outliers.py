"""Outlier detection for monetary amounts, using the mean plus k population standard deviations.

The limit is computed from exact sums of integer cents. With floating-point aggregates, an amount
exactly at the limit, as in a constant column, could fall on either side of it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.operators.broadcasting import MAX_DIMENSION_ROWS
from truetally.sources.scratch import materialize


def _to_cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


def _histogram(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    non_null = df.filter(F.col(amount_col).isNotNull())
    return non_null.groupBy(*keys, _to_cents(amount_col).alias("cents")).agg(
        F.count("*").alias("rows")
    )


def _compute_upper_limits(
    histogram: DataFrame, keys: Sequence[str], deviations: float
) -> DataFrame:
    """Return each key's count `n` and its `largest` amount, `mean` and `limit` in cents."""
    sums = histogram.groupBy(*keys).agg(
        F.expr("sum(rows) AS n"),
        F.expr("max(cents) AS largest"),
        F.expr("sum(CAST(cents AS DECIMAL(38, 0)) * rows) AS total"),
        F.expr("sum(CAST(cents AS DECIMAL(38, 0)) * cents * rows) AS squares"),
    )
    # Centre on the mean's integer part to keep the sums small and avoid catastrophic cancellation.
    centred = sums.selectExpr(
        *keys,
        "n",
        "largest",
        "total DIV n AS centre",
        "double(total % n) AS excess",
        "double(squares - (total DIV n) * (total + total % n)) AS squares",
    )
    return centred.selectExpr(
        *keys,
        "n",
        "largest",
        "centre + excess / n AS mean",
        f"centre + (excess + {deviations} * sqrt(n * squares - excess * excess)) / n AS limit",
    )


def is_upper_outlier(df: DataFrame, amount_col: str, deviations: float) -> Column:
    """Return whether a row's amount is strictly above the limit computed over all of `df`."""
    limit = _compute_upper_limits(
        _histogram(df, [], amount_col), [], deviations
    ).select("limit")
    return _to_cents(amount_col) > limit.scalar()


def remove_upper_outliers(
    df: DataFrame, key: str, amount_col: str, deviations: float
) -> DataFrame:
    """Iteratively remove upper outliers per key until none remain.

    The input is scanned once to build a histogram. Each pass uses that histogram and processes
    only the keys that have not converged.

    Returns:
        One row per key with the number of `passes` that removed outliers, the counts of amounts
        `kept` and `removed`, and the final `mean` and `limit`.
    """
    histogram = materialize(_histogram(df, [key], amount_col))
    has_outliers = F.col("largest") > F.col("limit")

    stats = _compute_upper_limits(histogram, [key], deviations)
    stats = materialize(stats.withColumns({"all_rows": F.col("n"), "passes": F.lit(0)}))
    while active_key_count := stats.filter(has_outliers).count():
        limits = stats.filter(has_outliers).selectExpr(
            key, "all_rows", "limit", "passes + 1 AS passes"
        )
        if active_key_count <= MAX_DIMENSION_ROWS:
            limits = F.broadcast(limits)
        inliers = histogram.join(limits, key).filter(F.col("cents") <= F.col("limit"))
        updated_stats = _compute_upper_limits(
            inliers, [key, "all_rows", "passes"], deviations
        )
        stats = materialize(stats.filter(~has_outliers).unionByName(updated_stats))
    return stats.select(
        key,
        "passes",
        F.col("n").alias("kept"),
        (F.col("all_rows") - F.col("n")).alias("removed"),
        (F.col("mean") / 100).alias("mean"),
        (F.col("limit") / 100).alias("limit"),
    )
