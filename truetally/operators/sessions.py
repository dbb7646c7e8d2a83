"""Gap-based sessionization of events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from truetally.functions.calendar import clock_seconds
from truetally.operators.skew import join_skewed_lookup, split_hot_keys


def with_session_start(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Add `session_start`, the earliest timestamp in each event's session.

    A session ends when a non-null key's next event is more than `max_gap_seconds` later.
    """

    def sessionize_spans(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start_col)
        gap = clock_seconds(F.col(start_col)) - clock_seconds(
            F.lag(end_col).over(window)
        )
        new_session_start = F.when(
            gap.isNull() | (gap > max_gap_seconds), F.col(start_col)
        )
        marked = spans.withColumn("session_start", new_session_start)
        return marked.withColumn("session_start", F.max("session_start").over(window))

    def sessionize_by_bucket(hot: DataFrame) -> DataFrame:
        # A session cannot break within a time bucket as wide as the maximum gap, so only buckets
        # need sorting, and their number is bounded by the time range.
        bucket_keys = [*keys, "_slot"]
        bucketed = hot.withColumn(
            "_slot", F.floor(clock_seconds(F.col(time_col)) / max_gap_seconds)
        )
        spans = bucketed.groupBy(bucket_keys).agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
        )
        session_starts = sessionize_spans(spans, "_first", "_last").select(
            *bucket_keys, "session_start"
        )
        return join_skewed_lookup(bucketed, session_starts, bucket_keys, "inner").drop(
            "_slot"
        )

    return split_hot_keys(events, keys).apply(
        lambda cold: sessionize_spans(cold, time_col, time_col), sessionize_by_bucket
    )
