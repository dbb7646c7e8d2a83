"""Test ingestion of CSV files from disk. The malformed lines are synthetic."""

import gzip
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    row_multiset,
    rows,
    settings,
    get_reference_sql,
)
from truetally import Warehouse
from truetally.jobs.dashboard import exports_to_dashboard
from truetally.jobs.ingest import ingest_folder
from truetally.queries import catalog
from truetally.sources.export_files import read_export_folder
from truetally.streaming.ingest import start_folder_ingest
from truetally.streaming.live_tables import start_live_table

HEADER = "Transaction Id,Customer Id,Order Timestamp,Channel,Revenue,Product"


def order_line(number: int) -> str:
    return f"T{number},C1,01/05/2024 09:05,Email,10.00,Mug"


@pytest.fixture
def exports(tmp_path) -> Path:
    folder = tmp_path / "exports"
    folder.mkdir()
    return folder


def write_export(folder: Path, name: str, *lines: str) -> None:
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_line_numbers_are_consecutive_across_file_splits(spark, exports):
    lines = [HEADER, *[order_line(n) if n % 10 else "" for n in range(2000)]]
    (exports / "Shop [1] + Co 100% orders.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_df = read_export_folder(spark, str(exports))
        assert rows(lines_df.orderBy("line_no").drop("received_at")) == [
            ("Shop [1] + Co 100% orders.csv", line_no, "orders", line)
            for line_no, line in enumerate(lines, 1)
        ]


def test_feed_is_inferred_from_file_name(spark, exports):
    for name in ["weekly_alerts.CSV", "spend_2024.csv", "reorders.csv", "orders.txt"]:
        write_export(exports, name, HEADER)
    (exports / "orders.csv.gz").write_bytes(gzip.compress(HEADER.encode()))
    assert dict(
        rows(read_export_folder(spark, str(exports)).select("file_name", "feed"))
    ) == {
        "weekly_alerts.CSV": "alerts",
        "spend_2024.csv": "spend",
        "orders.csv.gz": "orders",
        "reorders.csv": "",
    }


def test_fields_are_staged_unchanged_and_malformed_lines_are_quarantined(
    exports, warehouse
):
    write_export(
        exports,
        "orders.csv",
        "Any,Header",
        ' T1,,x,"",007,"Lamp, 18"""',
        "",
        'a"b',
        "a,b",
    )
    write_export(exports, "returns.csv", "Id", "1")
    ingest_folder(str(exports), warehouse)
    assert rows(warehouse["staging_orders"]) == [
        (" T1", "", "x", "", "007", 'Lamp, 18"')
    ]
    assert warehouse["staging_spend"].isEmpty()
    quarantined_df = warehouse["quarantine_lines"].drop("feed", "received_at")
    assert sorted(rows(quarantined_df)) == [
        ("orders.csv", 4, 'a"b', "bad_quoting"),
        ("orders.csv", 5, "a,b", "wrong_field_count"),
        ("returns.csv", 2, "1", "unknown_feed"),
    ]


@pytest.mark.parametrize("streaming", [False, True])
def test_each_file_is_ingested_exactly_once(exports, warehouse, streaming):
    def ingest_and_get_ids() -> list[str]:
        if streaming:
            start_folder_ingest(
                str(exports), warehouse, maxFilesPerTrigger=1
            ).awaitTermination()
        else:
            ingest_folder(str(exports), warehouse)
        return sorted(
            row.transaction_id for row in warehouse["staging_orders"].collect()
        )

    write_export(exports, "orders_1.csv", HEADER, order_line(1), "footer")
    assert ingest_and_get_ids() == ingest_and_get_ids() == ["T1"]
    write_export(exports, "orders_2.csv", HEADER, order_line(1), order_line(2))
    write_export(exports, "orders_3.csv", HEADER)
    assert ingest_and_get_ids() == ["T1", "T1", "T2"]
    assert sorted(rows(warehouse["export_manifest"].drop("feed", "received_at"))) == [
        ("orders_1.csv", 2, 1, 1),
        ("orders_2.csv", 2, 2, 0),
        ("orders_3.csv", 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("ingest_staging_csv", "line_no"),
        ("exports_to_channel_dashboard", "order_count"),
    ],
)
def test_ingest_queries_accept_exports_dir(spark, exports, warehouse, query, column):
    write_export(exports, "orders.csv", HEADER, order_line(1))
    result_df = catalog()[query](
        spark, warehouse.root, warehouse.root, exports_dir=str(exports)
    )
    assert not result_df.filter(f"{column} > 0").isEmpty()
    assert warehouse["staging_orders"].count() == 1


def test_downstream_stream_reads_ingested_rows_once_after_compaction(
    exports, warehouse
):
    for number in (1, 2, 3):
        write_export(
            exports,
            f"orders_{number}.csv",
            HEADER,
            order_line(number).replace("Email", "Fax"),
        )
        ingest_folder(str(exports), warehouse)
        warehouse.table("staging_orders").compact()
        start_live_table("live_issue_counts", warehouse, warehouse).awaitTermination()
    assert rows(warehouse["live_issue_counts"].drop("order_date")) == [
        ("unexpected_channel", 3)
    ]


def test_dashboard_is_unchanged_by_redelivered_files(
    spark, sample_root, exports, warehouse
):
    data_dir = str(sample_root / "sf0.001")
    lines_by_file = defaultdict(list)
    for line in Warehouse(spark, data_dir)["export_lines"].orderBy("line_no").collect():
        lines_by_file[line.file_name].append(line.line_text)
    for name, lines in lines_by_file.items():
        write_export(exports, name, *lines)

    initial_df = exports_to_dashboard(str(exports), warehouse, datetime(2025, 1, 1))
    assert_matches_sql(
        initial_df, get_reference_sql("exports_to_channel_dashboard"), data_dir
    )
    initial_staged_count = warehouse["staging_orders"].count()

    for name, lines in lines_by_file.items():
        write_export(exports, f"again_{name}", *lines)
    assert row_multiset(
        exports_to_dashboard(str(exports), warehouse, datetime(2025, 1, 2))
    ) == row_multiset(initial_df)
    assert warehouse["staging_orders"].count() == 2 * initial_staged_count
    assert len(list(Path(warehouse.reports_path).glob("flagged_issues_report_*"))) == 2


@pytest.mark.parametrize("streaming", [False, True])
def test_nested_files_are_ingested_once_by_relative_path(exports, warehouse, streaming):
    names = [
        "orders.csv",
        "late 100%/orders/b.csv",
        "store=1/orders.csv",
        "store=2/orders.csv",
    ]
    for number, name in enumerate(names):
        (exports / name).parent.mkdir(parents=True, exist_ok=True)
        write_export(exports, name, HEADER, order_line(number))
    for _ in range(2):
        if streaming:
            start_folder_ingest(str(exports), warehouse).awaitTermination()
        else:
            ingest_folder(str(exports), warehouse)
    staged = warehouse["staging_orders"].collect()
    assert sorted(row.transaction_id for row in staged) == ["T0", "T1", "T2", "T3"]
    assert sorted(
        row.file_name for row in warehouse["export_manifest"].collect()
    ) == sorted(names)
