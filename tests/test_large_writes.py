"""Test writing month partitions that are large enough to fill their tasks."""

from pathlib import Path

from tests.support import create_df, generate_bulk_orders, order, task_totals
from truetally.schemas import ORDERS


def test_write_skips_shuffle_for_large_partition_and_consolidates_small_one(
    spark, warehouse
):
    small_partition_df = create_df(
        spark, ORDERS, [order(f"S{number}", at="2042-01-01") for number in range(20)]
    )
    table = warehouse.table("warehouse_orders")
    with task_totals(spark) as task_metrics:
        table.append(
            generate_bulk_orders(spark, 0, 110_000).union(small_partition_df), "history"
        )
    assert 20 <= task_metrics["shuffled_rows"] < 100
    assert table.read().select("transaction_id").distinct().count() == 110_020
    assert table.read().count() == 110_020
    partition_dirs = sorted(
        file.parent.name for file in Path(table.folder.path).rglob("*.parquet")
    )
    assert partition_dirs == [
        "month=2024-05-01",
        "month=2024-05-01",
        "month=2042-01-01",
    ]
