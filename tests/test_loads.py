"""Test loads, merges and audits on hand-written rows. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    row_multiset,
    create_df,
    order,
    rows,
    spend,
    staged_order,
    staged_spend,
)
from truetally import Warehouse
from truetally.jobs import load, merge
from truetally.jobs.audit import audit_warehouse
from truetally.jobs.build import build_warehouse
from truetally.operators.constraints import ConstraintViolation
from truetally.plans import channel_reports
from truetally.schemas import (
    ORDERS,
    SPEND,
    STAGING_ALERTS,
    STAGING_ORDERS,
    STAGING_SPEND,
)

AS_OF = datetime(2025, 1, 1)


@pytest.fixture
def staged(spark):
    return lambda *records: create_df(spark, STAGING_ORDERS, records)


def test_orders_are_loaded_or_quarantined_with_all_reasons(
    staged, channels, warehouse, either_plan
):
    staging_df = staged(
        *[staged_order("copied")] * 6,
        staged_order("copied", channel="GOOGLE ADS"),
        staged_order("padded"),
        staged_order(" padded", revenue=" ", product=" Mug "),
        *[staged_order("disputed", product=name) for name in "ABCDE"],
        staged_order("DISPUTED", channel="google_ads"),
        staged_order(None, None, "soon", None, "$1", None),
        staged_order(None),
    )
    loaded_df = load.load_orders(staging_df, channels, warehouse, "1")
    expected = [order(" padded", revenue=None), order("copied"), order("padded")]
    assert sorted(rows(loaded_df)) == expected
    all_reasons = "bad_transaction_id,bad_customer_id,bad_timestamp,unknown_channel,bad_revenue,bad_product"
    assert row_multiset(
        warehouse["quarantine_orders"].select("transaction_id", "reasons")
    ) == {
        ("disputed", "duplicate_key"): 5,
        ("DISPUTED", "duplicate_key,unknown_channel"): 1,
        (None, all_reasons): 1,
        (None, "bad_transaction_id"): 1,
    }


def test_channel_missing_from_dimension_is_rejected(staged, channels, warehouse):
    non_email_channels_df = channels.filter("channel_name <> 'Email'")
    staging_df = staged(staged_order(channel="Email"))
    assert load.load_orders(staging_df, non_email_channels_df, warehouse, "1").isEmpty()
    assert warehouse["quarantine_orders"].first().reasons == "unknown_channel"


def test_strict_load_raises_on_invalid_rows_and_writes_nothing(
    staged, channels, warehouse
):
    invalid_df = staged(staged_order("T1"), staged_order("T2", revenue="N/A"))
    with pytest.raises(ConstraintViolation) as exc_info:
        load.load_orders(invalid_df, channels, warehouse, "1", strict=True)
    assert exc_info.value.counts == {"bad_revenue": 1}
    assert not Path(warehouse.root).exists()

    valid_df = staged(staged_order(), staged_order())
    assert rows(load.load_orders(valid_df, channels, warehouse, "1", strict=True)) == [
        order()
    ]


@pytest.mark.parametrize(
    ("job", "feed"), [(load.load_spend, "spend"), (load.load_alerts, "alerts")]
)
def test_load_assigns_sequential_ids_from_one_and_is_idempotent(
    spark, awkward_dir, warehouse, job, feed
):
    tables = Warehouse(spark, awkward_dir)
    staging_df = tables[f"staging_{feed}"].repartition(5)
    initial, rerun, reloaded = (
        rows(job(staging_df, tables["channels"], warehouse, load_id))
        for load_id in "112"
    )
    assert sorted(initial) == sorted(rerun)
    for loaded in (initial, reloaded):
        assert sorted(row[0] for row in loaded) == list(range(1, len(initial) + 1))


def test_quality_log_appends_once_per_load_with_increasing_ids(
    spark, awkward_dir, warehouse
):
    tables = Warehouse(spark, awkward_dir)
    log = warehouse.table("data_quality_log")
    log.replace(tables["data_quality_log"])
    existing = row_multiset(log.read())
    staging_dfs = tables["staging_orders"], tables["staging_spend"]
    for _ in range(2):
        appended = row_multiset(
            load.append_quality_log(*staging_dfs, warehouse, "1", AS_OF)
        )
    assert row_multiset(log.read()) == existing + appended
    new_ids = {entry[0] for entry in appended}
    assert len(new_ids) == appended.total()
    assert min(new_ids) > max(entry[0] for entry in existing)


def test_warehouse_row_counts_reconcile_with_staging(spark, awkward_dir, warehouse):
    counts = dict(
        rows(build_warehouse(Warehouse(spark, awkward_dir), warehouse, AS_OF))
    )
    duplicates_df = warehouse["data_quality_log"].filter(
        "issue_type = 'exact_duplicate'"
    )
    for feed in ("orders", "spend", "alerts"):
        duplicate_count = duplicates_df.filter(
            f"source_table = 'staging_{feed}'"
        ).count()
        quarantined_count = warehouse[f"quarantine_{feed}"].count()
        assert (
            counts[f"staging_{feed}"]
            == counts[feed] + duplicate_count + quarantined_count
        )

    audit_counts = dict(rows(warehouse["audit_counts"].drop("as_of")))
    enforced_checks = [
        "duplicate_order_keys",
        "null_customer",
        "negative_spend",
        "orphan_orders",
    ]
    assert [audit_counts[check] for check in enforced_checks] == [0, 0, 0, 0]
    view_total_df = spark.sql(
        "SELECT sum(order_count) FROM vw_daily_revenue_by_channel"
    )
    assert view_total_df.first()[0] == counts["orders"]
    assert not spark.table("vw_daily_spend_by_channel").isEmpty()


def test_audits_store_failing_rows_and_count_history(spark, awkward_dir, warehouse):
    tables = Warehouse(spark, awkward_dir)
    audit_warehouse(tables, warehouse, datetime(2024, 3, 1))
    counts = dict(rows(audit_warehouse(tables, warehouse, AS_OF)))
    assert len(counts) == 17 and all(counts.values())
    assert warehouse["audit_revenue_outliers"].count() == counts["revenue_outliers"]
    negative_revenue_df = warehouse["audit_order_rows"].filter(
        "check_name = 'negative_revenue'"
    )
    assert (
        negative_revenue_df.filter("revenue < 0").count() == counts["negative_revenue"]
    )
    assert warehouse["audit_counts"].count() == 2 * 17


def test_upsert_reports_merge_action_for_each_order(
    spark, staged, channels, warehouse, either_plan
):
    existing = [order("same"), order("recased"), order("blanked"), *[order("many")] * 6]
    existing += [order("untouched", None, channel_id=9)] * 6
    staging_df = staged(
        *map(staged_order, ["same", "RECASED", "many", "new"]),
        staged_order("blanked", revenue=""),
        staged_order("untouched", channel="Fax"),
    )
    merged_df = merge.upsert_orders(
        create_df(spark, ORDERS, existing), staging_df, channels, warehouse, "1"
    )
    assert row_multiset(merged_df) == {
        (*order("same"), "unchanged"): 1,
        (*order("RECASED"), "updated"): 1,
        (*order("many"), "updated"): 1,
        (*order("blanked", revenue=None), "updated"): 1,
        (*order("new"), "inserted"): 1,
        (*existing[-1], "kept"): 6,
    }
    assert warehouse["quarantine_orders"].count() == 1

    rerun_df = merge.upsert_orders(
        warehouse["warehouse_orders"], staging_df, channels, warehouse, "2"
    )
    assert row_multiset(rerun_df.drop("action")) == row_multiset(
        merged_df.drop("action")
    )


def test_spend_restatement_replaces_all_rows_for_campaign_day(
    spark, channels, warehouse
):
    existing = [spend(1), spend(2, net="4.00"), spend(70, on="2024-05-02")]
    incoming = [staged_spend(campaign_name="SPRING"), staged_spend("03/05/2024")]
    merged_df = merge.merge_spend(
        create_df(spark, SPEND, existing),
        create_df(spark, STAGING_SPEND, incoming),
        channels,
        warehouse,
        "1",
    )
    sorted_rows = merged_df.orderBy("spend_date").collect()
    assert [row.action for row in sorted_rows] == ["restated", "kept", "inserted"]
    assert tuple(sorted_rows[1]) == (*existing[2], "kept")
    assert {sorted_rows[0].spend_id, sorted_rows[2].spend_id} == {71, 72}


def test_daily_revenue_is_updated_incrementally_across_batches(
    spark, staged, channels, warehouse
):
    def create_batch(*orders: tuple) -> dict:
        return {
            "staging_orders": staged(*orders),
            "staging_spend": create_df(spark, STAGING_SPEND, [staged_spend()]),
            "staging_alerts": create_df(spark, STAGING_ALERTS, []),
        }

    initial_orders = [
        staged_order(f"T{day}", order_timestamp=f"{day}/5/2024 9:05")
        for day in (1, 2, 3)
    ]
    build_warehouse(create_batch(*initial_orders), warehouse, AS_OF)
    redated_order = staged_order("T1", order_timestamp="4/5/2024 9:05", revenue="7.00")
    null_revenue_order = staged_order("T2", order_timestamp="2/5/2024 9:05", revenue="")
    for day, incoming in enumerate(
        [
            [redated_order],
            [null_revenue_order],
            [null_revenue_order, null_revenue_order],
        ],
        2,
    ):
        merge.merge_delivery(create_batch(*incoming), warehouse, datetime(2025, 1, day))
        recomputed_df = channel_reports.daily_revenue(
            warehouse["warehouse_orders"], channels
        )
        assert row_multiset(
            warehouse["daily_revenue"].drop("known_orders")
        ) == row_multiset(recomputed_df)

    assert dict(
        rows(warehouse["daily_revenue"].select("order_date", "total_revenue"))
    ) == {
        date(2024, 5, 2): None,
        date(2024, 5, 3): Decimal(10),
        date(2024, 5, 4): Decimal(7),
    }
    table = warehouse.table("daily_revenue")
    assert [table.read_commit(label).count() for label in table.appended_labels()] == [
        1,
        1,
        0,
    ]
    assert warehouse["warehouse_spend"].count() == 1

    # Simulate a run that aborts after refreshing daily revenue, then redeliver its batch.
    retried_batch = create_batch(staged_order("T9", order_timestamp="9/5/2024 9:05"))
    existing_df = warehouse["warehouse_orders"]
    merge.refresh_daily_revenue(
        existing_df, retried_batch["staging_orders"], channels, warehouse, "given_up"
    )
    merge.merge_delivery(retried_batch, warehouse, datetime(2025, 1, 9))
    assert (
        warehouse["daily_revenue"]
        .filter("order_date = '2024-05-09'")
        .first()
        .order_count
        == 1
    )
