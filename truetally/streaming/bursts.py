"""Detect bursts of repeated orders for the same customer and product in the order stream.

A run is a maximal sequence of such orders in quick succession, and a burst is a run with multiple
transaction ids. An arbitrarily late row can extend a run or merge two, which a session window could
only support by rewriting its entire output in every batch. Instead, checkouts and runs are
partitioned by day, with each run stored under every day it spans, so a batch reads and rewrites
only the days around its own rows.

A checkout later retracted by a change feed was still submitted, so it remains in its run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from truetally.domain import RESUBMISSION_SECONDS
from truetally.operators.frames import union_all
from truetally.operators.sessions import with_session_start
from truetally.operators.skew import join_skewed_lookup
from truetally.plans.double_orders import normalize_checkouts
from truetally.sources.scratch import materialize
from truetally.sources.table import Table
from truetally.sources.warehouse import Warehouse
from truetally.streaming.reports import change_sign
from truetally.streaming.runner import start

_KEY = ["customer_id", "product"]
_KEY_DAY = [*_KEY, "run_day"]


def start_burst_watch(
    orders: DataFrame,
    warehouse: Warehouse,
    max_gap_seconds: int = RESUBMISSION_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain all runs with more than one checkout in `live_checkout_runs`."""
    checkouts_table = warehouse.table("live_checkouts")
    runs_table = warehouse.table("live_checkout_runs")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        checkouts_table.append(batch_df, label)
        events = checkouts_table.read_commit(label).withColumn("is_new", F.lit(True))
        if runs_table.commits():
            events = union_all(
                [
                    events,
                    _find_neighboring_checkouts(
                        events, checkouts_table, runs_table, max_gap_seconds
                    ),
                ]
            )
        sessionized = with_session_start(
            events, _KEY, "order_timestamp", max_gap_seconds
        )
        changed_runs = materialize(
            _explode_run_days(_changed_runs(sessionized), "first_order", "last_order")
        )
        affected_days = runs_table.layout.period.starts_in(changed_runs)
        unchanged_runs = runs_table.read_periods(affected_days).join(
            changed_runs, [*_KEY, "first_order"], "left_anti"
        )
        current_runs = unchanged_runs.unionByName(
            changed_runs.filter(F.col("transactions") > 0)
        )
        runs_table.replace_periods(current_runs, affected_days, label)

    submitted = normalize_checkouts(orders.filter(change_sign(orders) > 0))
    checkouts = submitted.select(*_KEY, "order_timestamp", "transaction_id")
    return start(checkouts, warehouse, "live_checkout_runs", write_batch, every)


def read_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the stored runs with at least two distinct transaction ids."""
    runs = warehouse.table("live_checkout_runs").read()
    return runs.filter("transactions > 1 AND run_day = to_date(first_order)").drop(
        "run_day"
    )


def _explode_run_days(
    df: DataFrame, start_time: Column | str, end_time: Column | str
) -> DataFrame:
    return df.withColumn(
        "run_day", F.explode(F.sequence(F.to_date(start_time), F.to_date(end_time)))
    )


def _find_neighboring_checkouts(
    new_checkouts: DataFrame,
    checkouts_table: Table,
    runs_table: Table,
    max_gap_seconds: int,
) -> DataFrame:
    """Return the stored checkouts that could belong to the same run as a new checkout.

    The result also includes a marker row with a null transaction id at the start of each nearby
    stored run.
    """
    order_time = F.col("order_timestamp")
    max_gap = F.make_dt_interval(secs=F.lit(max_gap_seconds))
    get_partition_days = runs_table.layout.period.starts_in
    nearby_days = materialize(
        _explode_run_days(new_checkouts, order_time - max_gap, order_time + max_gap)
        .select(_KEY_DAY)
        .distinct()
    )
    nearby_runs = runs_table.read_periods(get_partition_days(nearby_days)).join(
        nearby_days, _KEY_DAY, "left_semi"
    )
    nearby_runs = materialize(nearby_runs.drop("run_day").distinct())
    run_days = _explode_run_days(nearby_runs, "first_order", "last_order").select(
        _KEY_DAY
    )
    lookup_keys = nearby_days.union(run_days).distinct()

    stored_checkouts = checkouts_table.read_periods(
        get_partition_days(lookup_keys)
    ).withColumn("run_day", F.to_date(order_time))
    nearby_checkouts = join_skewed_lookup(
        stored_checkouts, lookup_keys, _KEY_DAY, "left_semi"
    )
    start_markers = nearby_runs.select(
        *_KEY, F.col("first_order").alias("order_timestamp")
    )
    return union_all([nearby_checkouts.drop("run_day"), start_markers])


def _changed_runs(sessionized: DataFrame) -> DataFrame:
    """Return runs with a new checkout, plus tombstones for the stored runs merged into them.

    A marker row keeps its stored run's original start time. If the run now starts earlier, the
    marker ends up in its own group, producing a tombstone with `transactions` equal to 0.
    """
    is_marker = F.isnull("transaction_id")
    first_order = F.when(is_marker, F.col("order_timestamp")).otherwise(
        F.col("session_start")
    )
    return (
        sessionized.groupBy(*_KEY, first_order.alias("first_order"))
        .agg(
            F.max("order_timestamp").alias("last_order"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter(
            "transactions = 0 OR is_new AND (transactions > 1 OR last_order > first_order)"
        )
        .drop("is_new")
    )
