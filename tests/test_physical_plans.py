"""Test the physical plan properties that queries need in order to scale."""

import re
from datetime import date, datetime

import pytest

from tests.support import create_df, order, rows, settings
from truetally import Warehouse
from truetally.plans.cleaning import check_orders
from truetally.plans.quality_report import find_issues
from truetally.queries import catalog
from truetally.schemas import ORDERS

QUERIES = catalog()


@pytest.fixture
def explain(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled."""

    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield get_plan


def shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_orders_are_deduplicated_and_key_checked_in_one_shuffle(
    spark, sample_dir, explain
):
    plan = explain(check_orders(Warehouse(spark, sample_dir)["staging_orders"]))
    assert shuffle_keys(plan) == ["_key"]
    assert plan.count("FileScan") == 1


def test_daily_roas_scans_each_table_once_with_column_pruning(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["daily_roas"](spark, sample_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert sorted(len(scan.split(",")) for scan in scans) == [2, 3, 3]


@pytest.mark.parametrize(
    "name", ["audit_order_rows", "audit_spend_rows", "export_header_drift"]
)
def test_row_level_checks_do_not_shuffle(spark, sample_dir, explain, name):
    assert shuffle_keys(explain(QUERIES[name](spark, sample_dir))) == []


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("orders_out_of_range", "LessThan(order_timestamp"),
        ("negative_revenue", "LessThan(revenue"),
        ("export_header_drift", "EqualTo(line_no,1)"),
    ],
)
def test_filters_are_pushed_down_to_file_scans(
    spark, sample_dir, explain, name, pushed
):
    assert pushed in explain(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["top_products_by_channel", "qa_review_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, explain, name
):
    assert re.search(
        "WindowGroupLimit.*Partial", explain(QUERIES[name](spark, sample_dir))
    )


def test_find_issues_uses_at_most_three_scans_and_review_sample_does_not_rescan(
    spark, sample_dir, explain
):
    issues = find_issues(
        Warehouse(spark, sample_dir)["staging_orders"], datetime(2025, 1, 1)
    )
    assert explain(issues).count("FileScan") <= 3
    assert "staging_orders" not in explain(
        QUERIES["qa_review_sample"](spark, sample_dir)
    )


def test_date_range_read_prunes_month_partitions(spark, warehouse, explain):
    orders = [
        order(at=day)
        for day in ("2024-04-30", "2024-05-02", "2024-05-03", "2024-06-01")
    ]
    table = warehouse.table("warehouse_orders")
    table.replace(create_df(spark, ORDERS, orders))
    in_range_df = table.read_between(date(2024, 5, 3), date(2024, 5, 31))
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ >= 2024-05-01", explain(in_range_df)
    )
    assert rows(in_range_df) == [orders[2]]
