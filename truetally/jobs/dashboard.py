"""Incremental pipeline from a folder of raw exports to the channel dashboard.

A warehouse's exports are treated as one staging table, so a later file may duplicate or conflict
with an earlier row. Only the orders and campaign days in new files are revalidated, and only their
months are rewritten. Rows merged into the warehouse by other deliveries are preserved.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.jobs import ingest, load, merge
from truetally.jobs.build import seed_channels
from truetally.jobs.changes import record_changes
from truetally.jobs.quality import report_issues
from truetally.jobs.steps import run_concurrently
from truetally.operators.constraints import (
    select_valid_rows,
    rejected,
    compact_checked_rows,
)
from truetally.operators.duplicates import dedup_digest
from truetally.plans import channel_reports, cleaning, merges
from truetally.plans.channels import standard_channel_ids
from truetally.sources.scratch import materialize
from truetally.sources.warehouse import Warehouse

_INITIAL_LOADERS = {"orders": load.load_orders, "spend": load.load_spend}


def exports_to_dashboard(
    folder: str, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Ingest new CSV exports from a folder, then run `refresh_dashboard`."""
    ingest.ingest_folder(folder, warehouse)
    return refresh_dashboard(warehouse, seed_channels(warehouse), as_of)


def refresh_dashboard(
    warehouse: Warehouse, channels: DataFrame, as_of: datetime
) -> DataFrame:
    """Load the data ingested since the last run, then publish and return `channel_dashboard`.

    The flagged issues report is written concurrently to the `reports` folder. The dashboard is
    published even if the report finds issues or fails.
    """

    def load_and_publish() -> None:
        if labels := ingest.list_pending_landings(warehouse):
            steps = [
                partial(_load, feed, labels, channels, warehouse)
                for feed in _INITIAL_LOADERS
            ]
            run_concurrently(warehouse.spark, steps)
            record_changes(warehouse)
            ingest.mark_loaded(warehouse, labels[-1])
        facts = warehouse["warehouse_orders"], warehouse["warehouse_spend"]
        warehouse.publish(
            "channel_dashboard", channel_reports.channel_dashboard(*facts, channels)
        )

    report_step = partial(
        report_issues, warehouse["staging_orders"], warehouse.reports_path, as_of
    )
    run_concurrently(warehouse.spark, [load_and_publish, report_step])
    return warehouse["channel_dashboard"]


def _load(
    feed: str, landings: list[str], channels: DataFrame, warehouse: Warehouse
) -> None:
    staged = warehouse[f"staging_{feed}"]
    label = f"load_after_{landings[-1]}"
    table = load.adopt_history(warehouse, f"warehouse_{feed}")
    if not table.commits():
        _INITIAL_LOADERS[feed](staged, channels, warehouse, label)
    if table.has(label):
        return

    new_rows = ingest.read_landed_tables(warehouse, landings)[f"staging_{feed}"]
    affected_rows = materialize(
        merges.find_matching_rows(staged, new_rows, cleaning.conflict_key(feed))
    )
    checked = materialize(
        compact_checked_rows(
            cleaning.CHECKS[feed](affected_rows, standard_channel_ids(channels))
        )
    )
    quarantine = warehouse.table(f"quarantine_{feed}")
    rejected_rows = rejected(checked)
    unaffected_rows = merges.without(
        quarantine.read(), affected_rows, dedup_digest(affected_rows)
    )
    quarantine.replace(
        unaffected_rows.unionByName(rejected_rows).hint("rebalance"), label
    )
    if feed == "orders":
        key_conflicts = rejected_rows.filter(
            F.col("reasons").startswith("duplicate_key")
        )
        merge.store_orders(
            table, select_valid_rows(checked), label, withdrawn=key_conflicts
        )
    else:
        merge.store_spend(table, select_valid_rows(checked), label)
