"""End-to-end CLI tests, from CSV ingestion to reports."""

import pytest

from tests.support import rows
from truetally import Warehouse
from truetally.cli import main
from truetally.queries import catalog

AS_OF_ARGS = ["--as-of", "2025-01-01"]


@pytest.fixture
def exports(tmp_path) -> str:
    files = {
        "orders.csv": [
            "T1,C1,1/5/2024 9:05,Meta Ads,30,Mug",
            "T2,C1,1/5/2024 9:05,Fax,30,Mug",
        ],
        "spend.csv": ["1/5/2024,meta_ads,Spring,12,10"],
        "alerts.csv": ["2024-05-01,Meta Ads,ROAS,No,3,2"],
    }
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for name, lines in files.items():
        (exports_dir / name).write_text("\n".join(["header", *lines]))
    return str(exports_dir)


def test_jobs_run_end_to_end(spark, exports, warehouse, tmp_path, capsys):
    root = warehouse.root
    output_dir = str(tmp_path / "result")
    commands = [
        ["ingest", exports, root],
        ["check", root, root, *AS_OF_ARGS],
        ["build", root, root, *AS_OF_ARGS],
        ["merge", root, root],
        ["audit", root, root],
        ["publish", root, root],
        ["stream", "live_orders", root, root, "--batch-bytes", "1000"],
        ["compact", root, "data_quality_log"],
        ["query", "recheck_alerts", root, "--output", output_dir],
    ]
    assert [main(command, spark) for command in commands] == [0] * len(commands)
    assert "8 issues" in capsys.readouterr().out
    assert warehouse["report_daily_roas"].first().roas == 3
    assert rows(warehouse["live_orders"]) == rows(warehouse["warehouse_orders"])
    assert spark.read.parquet(output_dir).first().verdict == "confirmed"


def test_strict_build_reports_violations_and_fails(spark, exports, warehouse, capsys):
    assert main(["watch", exports, warehouse.root], spark) == 0
    assert main(["build", warehouse.root, warehouse.root, "--strict"], spark) == 1
    assert "unknown_channel: 1" in capsys.readouterr().err
    assert "warehouse_spend" not in warehouse


def test_dashboard_command_builds_dashboard_from_exports(spark, exports, tmp_path):
    assert main(["dashboard", exports, str(tmp_path / "shop"), *AS_OF_ARGS], spark) == 0
    dashboard_df = Warehouse(spark, str(tmp_path / "shop"))["channel_dashboard"]
    assert rows(dashboard_df.filter("channel_name = 'Meta Ads'")) == [
        ("Meta Ads", 1, 30, 10, 10, 3)
    ]


def test_queries_command_lists_one_query_per_line(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
