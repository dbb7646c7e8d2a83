"""Test that incremental loads cause no data loss, duplicates or unnecessary rewrites."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    row_multiset,
    create_df,
    order,
    rows,
    staged_order,
    get_reference_sql,
    write_tables,
)
from truetally import Warehouse
from truetally.cli import main
from truetally.jobs import load, merge
from truetally.jobs.dashboard import refresh_dashboard
from truetally.jobs.ingest import ingest_lines
from truetally.operators.fingerprints import fingerprint
from truetally.plans import channel_reports
from truetally.queries import deliveries, loads, merges
from truetally.schemas import ORDERS, STAGING_ORDERS

AS_OF_ARGS = ["--as-of", "2025-01-01"]
ALERT_LINE = "2024-05-01,Meta Ads,ROAS,No,3,2"
STANDARD_CHANNELS = [(1, "Google Ads"), (2, "Meta Ads"), (3, "Email"), (4, "Organic")]


def write_exports(exports_dir: Path, **files: list[str]) -> str:
    exports_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (exports_dir / f"{name}.csv").write_text("\n".join(["header", *lines]))
    return str(exports_dir)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse, publish datasets, run streams, then merge a late-arriving correction."""
    base_dir = tmp_path_factory.mktemp("deliveries")
    root = str(base_dir / "shop")
    late_staging_dir = str(base_dir / "delivery")
    initial_exports = write_exports(
        base_dir / "exports",
        orders=[
            "T1,C1,1/5/2024 9:05,Meta Ads,30,Mug",
            "T0,C1,3/4/2024 9:05,Meta Ads,8,Mug",
        ],
        spend=["1/5/2024,meta_ads,Spring,12,10", "3/4/2024,meta_ads,Spring,4,4"],
        alerts=[ALERT_LINE],
    )
    late_exports = write_exports(
        base_dir / "late",
        orders=[
            "T2,C1,1/5/2024 9:09,Meta Ads,5,Mug",
            "T0,C1,1/5/2024 20:00,Meta Ads,,Mug",
        ],
        spend=["1/5/2024,meta_ads,SPRING,7,7"],
        alerts=[ALERT_LINE],
    )
    commands = [
        ["ingest", initial_exports, root],
        ["build", root, root, *AS_OF_ARGS],
        ["datasets", root, root, *AS_OF_ARGS],
        ["stream", "live_daily_revenue", root, root],
        ["stream", "live_daily_roas", root, root],
        ["ingest", late_exports, late_staging_dir],
        ["merge", late_staging_dir, root, *AS_OF_ARGS],
        ["merge", late_staging_dir, root],
    ]
    assert [main(command, spark) for command in commands] == [0] * len(commands)
    return Warehouse(spark, root)


def test_batch_with_reused_as_of_time_is_merged_exactly_once(shop):
    orders_df = shop["warehouse_orders"].select("transaction_id", "revenue")
    assert sorted(rows(orders_df)) == [("T0", None), ("T1", 30), ("T2", 5)]
    assert sorted(row.alert_id for row in shop["warehouse_alerts"].collect()) == [1, 2]


def test_dashboard_and_build_do_not_overwrite_merged_orders(
    spark, shop, tmp_path, capsys
):
    orders_before = row_multiset(shop["warehouse_orders"])
    exports_dir = str(Path(shop.root).with_name("exports"))
    assert main(["dashboard", exports_dir, shop.root, *AS_OF_ARGS], spark) == 0
    new_tables = {
        "staging_orders": [staged_order("T9")],
        "staging_spend": [],
        "staging_alerts": [],
    }
    assert (
        main(
            ["build", write_tables(tmp_path, new_tables), shop.root, *AS_OF_ARGS], spark
        )
        == 1
    )
    assert "holds merged deliveries" in capsys.readouterr().err
    assert row_multiset(shop["warehouse_orders"]) == orders_before
    assert (
        shop["channel_dashboard"]
        .filter("channel_name = 'Meta Ads'")
        .first()
        .order_count
        == 3
    )


def test_typed_streams_reflect_warehouse_corrections(spark, shop):
    for name in ("daily_revenue", "daily_roas", "alert_context", "checkout_runs"):
        assert main(["stream", f"live_{name}", shop.root, shop.root], spark) == 0
    group_key = date(2024, 5, 1), "Meta Ads"
    assert rows(shop["live_daily_revenue"]) == [(*group_key, 35, 3)]
    assert rows(shop["live_daily_roas"]) == [(*group_key, 35, 7, 5)]
    assert [row.revenue_that_day for row in shop["live_alert_context"].collect()] == [
        35,
        35,
    ]
    assert [row.transactions for row in shop["live_checkout_runs"].collect()] == [2]


def test_views_reflect_loads_and_published_datasets_have_no_stale_rows(spark, shop):
    new_session = spark.newSession()
    group_key = date(2024, 5, 1), "Meta Ads"
    assert rows(new_session.table(channel_reports.DAILY_REVENUE_VIEW)) == [
        (*group_key, 35, 3)
    ]
    spend_rows = sorted(rows(new_session.table(channel_reports.DAILY_SPEND_VIEW)))
    assert spend_rows == [(date(2024, 4, 3), "Meta Ads", 4, 4), (*group_key, 7, 7)]
    assert main(["datasets", shop.root, shop.root, *AS_OF_ARGS], spark) == 0
    assert rows(spark.read.parquet(shop.published_path("daily_roas"))) == [
        (*group_key, 35, 7, 5)
    ]


def test_merge_rewrites_only_affected_month_partitions(spark, channels, warehouse):
    history = [order(f"T{month}", at=f"2024-0{month}-01") for month in (3, 4, 5)]
    updates_df = create_df(spark, STAGING_ORDERS, [staged_order("T3")])
    merge.upsert_orders(
        create_df(spark, ORDERS, history), updates_df, channels, warehouse, "late"
    )
    partition_dirs = {
        Path(path).parts[-3:-1] for path in warehouse["warehouse_orders"].inputFiles()
    }
    assert {(commit.rpartition("-")[2], month) for commit, month in partition_dirs} == {
        ("history", "month=2024-04-01"),
        ("late", "month=2024-05-01"),
    }
    expected = row_multiset(create_df(spark, ORDERS, [order("T3"), *history[1:]]))
    assert row_multiset(warehouse["warehouse_orders"]) == expected
    warehouse.table("warehouse_orders").compact()
    assert row_multiset(warehouse["warehouse_orders"]) == expected


def test_incremental_dashboard_refresh_matches_full_load(spark, awkward_dir, tmp_path):
    tables = Warehouse(spark, awkward_dir)
    incremental, full_load = (
        Warehouse(spark, str(tmp_path / name)) for name in ("steps", "once")
    )
    for num_buckets in (1, 2):
        ingest_lines(
            tables["export_lines"].filter(f"crc32(file_name) % 2 < {num_buckets}"),
            incremental,
        )
        dashboard_df = refresh_dashboard(
            incremental, tables["channels"], datetime(2025, 1, 1)
        )
    assert len(incremental.table("warehouse_orders").commits()) == 2
    assert_matches_sql(
        dashboard_df, get_reference_sql("exports_to_channel_dashboard"), awkward_dir
    )
    load.load_orders(
        incremental["staging_orders"], tables["channels"], full_load, "all"
    )
    load.load_spend(incremental["staging_spend"], tables["channels"], full_load, "all")
    for name in (
        "warehouse_orders",
        "quarantine_orders",
        "warehouse_spend",
        "quarantine_spend",
    ):
        assert row_multiset(incremental[name].drop("spend_id")) == row_multiset(
            full_load[name].drop("spend_id")
        )


def test_reused_output_dir_accepts_new_input(spark, tmp_path):
    def write_batch(name: str) -> str:
        order_tables = {"warehouse_orders": [], "staging_orders": [staged_order(name)]}
        return write_tables(
            tmp_path / name, {"channels": STANDARD_CHANNELS, **order_tables}
        )

    first_dir = write_batch("A")
    second_dir = write_batch("B")
    for data_dir in (first_dir, second_dir, first_dir):
        loaded_df = loads.load_orders(spark, data_dir, str(tmp_path / "loaded"))
        assert rows(loaded_df) == [order(Path(data_dir).name)]
    merges.upsert_orders(spark, first_dir, str(tmp_path / "merged"))
    merged_df = merges.upsert_orders(spark, second_dir, str(tmp_path / "merged"))
    assert sorted(rows(merged_df)) == [(*order("A"), "kept"), (*order("B"), "inserted")]


def test_fingerprint_is_sensitive_to_nulls_and_duplicates_but_not_row_order(spark):
    row = "b", "c"
    datasets = [[("a", None), row], [(None, "a"), row], [row], [row] * 3]
    fingerprints = [
        fingerprint(create_df(spark, "x string, y string", values))
        for values in datasets
    ]
    assert len(set(fingerprints)) == 4
    assert (
        fingerprint(create_df(spark, "x string, y string", datasets[0][::-1]))
        == fingerprints[0]
    )


def test_build_and_dry_run_use_input_channels_table(spark, tmp_path, warehouse):
    tables = {
        "channels": [(11, "Google Ads"), (12, "Meta Ads")],
        "staging_orders": [staged_order("T1"), staged_order("T2", channel="Email")],
        "staging_spend": [],
        "staging_alerts": [],
    }
    data_dir = write_tables(tmp_path / "given", tables)
    loads.build_warehouse(spark, data_dir, warehouse.root)
    assert rows(warehouse["warehouse_orders"]) == [order(channel_id=11)]
    violations_df = loads.enforce_constraints(spark, data_dir)
    assert rows(violations_df) == [("staging_orders", "unknown_channel", 1)]


def test_insert_quarantines_duplicate_keys(spark, channels, warehouse):
    staged_df = create_df(
        spark, STAGING_ORDERS, [staged_order("t1", revenue="7"), staged_order("T2")]
    )
    orders_df = merge.insert_orders(
        create_df(spark, ORDERS, [order()]), staged_df, channels, warehouse, "1"
    )
    assert sorted(rows(orders_df)) == [order("T1", revenue=Decimal(10)), order("T2")]
    assert warehouse["quarantine_orders"].first().reasons == "duplicate_key"


def test_id_gaps_exclude_stored_ids_and_distinguish_block_jumps(spark, tmp_path):
    staged_rows = [
        staged_order(transaction_id) for transaction_id in ("T1", "T5", "T5000000")
    ]
    data_dir = write_tables(
        tmp_path, {"staging_orders": staged_rows, "warehouse_orders": [order("t2")]}
    )
    assert sorted(rows(deliveries.transaction_id_gaps(spark, data_dir))) == [
        ("T", 3, 4, 2, "lost_orders"),
        ("T", 6, 4_999_999, 4_999_994, "block_jump"),
    ]
