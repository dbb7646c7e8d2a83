"""Operators for time series with at most one row per key and day.

Inputs are already aggregated to daily grain, so window size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from truetally.operators.frames import explode_matches

# Any monetary total can be scaled by up to 2**900 without overflowing a double.
_MAX_BINARY_EXPONENT = 900


def day_window(keys: Sequence[str], date_col: str, start: int, end: int) -> WindowSpec:
    """Return a per-key range window between two calendar day offsets; negative ones look back."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def geometric_adstock(
    keys: Sequence[str], date_col: str, amount: Column, retention: Column
) -> Column:
    """Return each day's amount plus `retention` times the previous calendar day's adstock.

    `retention` must be constant within a key and strictly between 0 and 1.

    The recurrence is computed as a running sum of amounts divided by their decay factor. To avoid
    overflow, the scaling restarts in blocks of days. Only the current and previous blocks are
    summed, since older contributions have decayed by a factor of 2**-900 or more.
    """
    block_days = F.ceil(_MAX_BINARY_EXPONENT / -F.log2(retention))
    block_id = F.floor(F.unix_date(date_col) / block_days)
    decay = F.pow(retention, F.pmod(F.unix_date(date_col), block_days))
    scaled_sum = F.sum(amount.cast("double") / decay)
    running_sum = scaled_sum.over(Window.partitionBy(*keys, block_id).orderBy(date_col))
    prev_block_sum = scaled_sum.over(
        Window.partitionBy(*keys).orderBy(block_id).rangeBetween(-1, -1)
    )
    return (
        F.coalesce(prev_block_sum, F.lit(0.0)) * F.pow(retention, block_days)
        + running_sum
    ) * decay


def find_consecutive_day_runs(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, kind: Column, absent: str
) -> DataFrame:
    """Find each key's maximal runs of consecutive days with the same `kind` (gaps and islands).

    Days with a null kind are excluded. Missing days between a key's first and last date get the
    kind `absent`. Gaps are derived from adjacent rows, so an outlier date decades away adds one
    row rather than thousands.
    """
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    row_date = F.col(date_col)
    row_kind = F.col("kind")
    continues_run = (F.lag(date_col).over(date_window) == row_date - 1) & (
        F.lag("kind").over(date_window) == row_kind
    )
    with_boundaries = daily_df.withColumn("kind", kind).withColumns(
        {
            "_start": F.when(~continues_run.eqNullSafe(True), row_date),
            "_next_day": F.lead(date_col).over(date_window),
            "_next_kind": F.lead("kind").over(date_window),
        }
    )
    with_boundaries = with_boundaries.withColumn(
        "_start", F.max("_start").over(date_window)
    )

    has_gap_after = F.col("_next_day") > row_date + 1
    is_run_end = row_kind.isNotNull() & (
        has_gap_after | ~row_kind.eqNullSafe(F.col("_next_kind"))
    )
    runs = explode_matches(
        with_boundaries,
        "_run",
        [
            (is_run_end, _run(F.col("_start"), row_date, row_kind)),
            (has_gap_after, _run(row_date + 1, F.col("_next_day") - 1, F.lit(absent))),
        ],
    )
    return runs.select(*keys, "_run.*")


def _run(first_date: Column, last_date: Column, kind: Column) -> Column:
    return F.struct(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        kind.alias("kind"),
        (F.datediff(last_date, first_date) + 1).alias("days"),
    )
