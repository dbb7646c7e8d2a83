"""Test crash recovery: repeatedly restarted jobs and streams must match an uninterrupted run."""

import threading
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables
from truetally import Warehouse
from truetally.jobs.build import build_warehouse
from truetally.jobs.dashboard import refresh_dashboard
from truetally.jobs.ingest import ingest_lines
from truetally.jobs.merge import merge_delivery
from truetally.queries.loads import quarantine_orders
from truetally.sources.filesystem import Folder
from truetally.streaming.live_tables import start_live_table
from truetally.streaming.quality import start_issue_counts

AS_OF = datetime(2025, 1, 1)


class PowerCut(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def despite_stops(monkeypatch):
    """Return a function that retries a job to completion while injecting crashes.

    The job crashes once just before and once just after publishing to each output directory.
    """
    original_publish = Folder.publish_as
    lock = threading.Lock()
    triggered_points = set()

    def crash_once(crash_point: tuple) -> None:
        with lock:
            if crash_point not in triggered_points:
                triggered_points.add(crash_point)
                raise PowerCut

    def publish_with_crashes(pending: Folder, target: Folder) -> None:
        crash_once((Path(target.path).parent, "before"))
        original_publish(pending, target)
        crash_once((Path(target.path).parent, "after"))

    def run_with_retries(job) -> None:
        triggered_points.clear()
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "publish_as", publish_with_crashes)
            for _ in range(60):
                try:
                    job()
                except PowerCut:
                    continue
                except StreamingQueryException as exc:
                    if "PowerCut" not in str(exc):
                        raise
                else:
                    assert triggered_points, "the job was never stopped"
                    return
        pytest.fail("the job makes no progress")

    return run_with_retries


def snapshot_tables(warehouse: Warehouse) -> dict:
    table_names = {path.parent.name for path in Path(warehouse.root).glob("*/commit=*")}
    tables_without_ids = {
        name: warehouse[name].drop("spend_id", "alert_id", "log_id")
        for name in table_names
    }
    return {
        name: sorted(map(str, df.collect())) for name, df in tables_without_ids.items()
    }


def land_and_publish(tables: Warehouse, warehouse: Warehouse, as_of: datetime) -> None:
    ingest_lines(tables["export_lines"], warehouse)
    refresh_dashboard(warehouse, tables["channels"], as_of)


@pytest.mark.parametrize("job", [build_warehouse, merge_delivery, land_and_publish])
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, despite_stops, job
):
    tables = Warehouse(spark, awkward_dir)
    baseline, interrupted = (
        Warehouse(spark, str(tmp_path / name)) for name in ("calm", "stopped")
    )
    if job is merge_delivery:
        for warehouse in (baseline, interrupted):
            write_tables(Path(warehouse.root), generate_edge_case_tables())
    job(tables, baseline, AS_OF)
    despite_stops(lambda: job(tables, interrupted, AS_OF))
    assert snapshot_tables(interrupted) == snapshot_tables(baseline)


def live_table_starter(name: str):
    return lambda source, target: start_live_table(name, source, target)


def stored(name: str):
    return lambda warehouse: warehouse[name]
