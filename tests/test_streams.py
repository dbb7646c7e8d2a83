"""Test how live tables handle individual late-arriving rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    append_parquet_file,
    order,
    rows,
    spend,
    staged_order,
    write_tables,
)
from truetally import Warehouse
from truetally.domain import CHANNEL_IDS
from truetally.streaming.bursts import read_bursts
from truetally.streaming.live_tables import start_live_table


@pytest.fixture
def source(spark, tmp_path) -> Warehouse:
    channels = [(channel_id, name) for name, channel_id in CHANNEL_IDS.items()]
    return Warehouse(spark, write_tables(tmp_path / "source", {"channels": channels}))


@pytest.fixture
def arrive(source, warehouse):
    """Return a function that appends source rows, runs a live table's stream and returns the table's rows."""

    def append_and_process(live_table: str, **tables: list[tuple]) -> list[tuple]:
        write_tables(Path(source.root), tables)
        start_live_table(live_table, source, warehouse).awaitTermination()
        return sorted(rows(warehouse[live_table]))

    return append_and_process


def test_conflicting_duplicate_permanently_quarantines_order(arrive, warehouse):
    assert arrive("live_orders", staging_orders=[staged_order("t1")]) == [order("t1")]
    assert arrive("live_orders", staging_orders=[staged_order("T1")]) == [order("T1")]
    conflicting_rows = [
        staged_order("T1", "A1"),
        staged_order("t1", "Z1", channel="Fax"),
    ]
    assert arrive("live_orders", staging_orders=conflicting_rows) == []
    assert sorted(
        rows(warehouse["live_quarantine_orders"].select("customer_id", "reasons"))
    ) == [
        ("A1", "duplicate_key"),
        ("C1", "duplicate_key"),
        ("Z1", "duplicate_key,unknown_channel"),
    ]
    assert arrive("live_orders", staging_orders=[staged_order("T1")]) == []
    assert warehouse["live_quarantine_orders"].count() == 3


def test_late_rows_are_not_dropped_after_future_dated_row(arrive):
    arrive(
        "live_daily_revenue",
        warehouse_orders=[order("T1"), order("T2", at="2042-01-01")],
    )
    assert arrive(
        "live_daily_revenue", warehouse_orders=[order("T1"), order("t1")]
    ) == [
        (date(2024, 5, 1), "Google Ads", Decimal(20), 2),
        (date(2042, 1, 1), "Google Ads", Decimal(10), 1),
    ]


def test_daily_roas_is_emitted_only_after_both_orders_and_spend_arrive(arrive):
    order_rows = [order(revenue="201.00")]
    assert (
        arrive("live_daily_roas", warehouse_orders=order_rows, warehouse_spend=[]) == []
    )
    spend_rows = [spend(1, net="150.00"), spend(2, campaign="Brand", net="50.00")]
    assert arrive("live_daily_roas", warehouse_spend=spend_rows) == [
        (date(2024, 5, 1), "Google Ads", Decimal(201), Decimal(200), Decimal("1.01"))
    ]


def test_late_order_merges_two_multi_day_bursts(arrive, warehouse, either_plan):
    start_time = datetime(2024, 4, 27)
    order_times = [start_time + timedelta(minutes=10 * step) for step in range(1001)]
    order_rows = [
        order(f"T{step % 900}", at=order_time)
        for step, order_time in enumerate(order_times)
    ]
    arrive("live_checkout_runs", warehouse_orders=order_rows[:500] + order_rows[501:])
    assert [row.transactions for row in read_bursts(warehouse).collect()] == [500, 500]
    arrive("live_checkout_runs", warehouse_orders=[order_rows[500]])
    assert rows(read_bursts(warehouse)) == [
        ("C1", "mug", start_time, order_times[-1], 900)
    ]


def test_running_stream_processes_new_rows_without_changing_session_conf(
    spark, source, warehouse
):
    original_conf = spark.conf.getAll
    append_parquet_file(Path(source.root), "staging_orders", [staged_order("T1")])
    query = start_live_table("live_orders", source, warehouse, every="200 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(Path(source.root), "staging_orders", [staged_order("T2")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(rows(warehouse["live_orders"])) == [order("T1"), order("T2")]
    assert spark.conf.getAll == original_conf
