"""Change data feeds that record the rows each write added to or removed from a fact table.

Feeds are append-only, so they can be streamed. The added rows minus the withdrawn rows up to any
delivery give the snapshot of the fact table as of that delivery.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.jobs.steps import run_concurrently
from truetally.plans import merges
from truetally.schemas import ACTION, FEEDS
from truetally.sources.table import Commit, Table
from truetally.sources.warehouse import Warehouse, change_feed_name

ADDED, WITHDRAWN = "added", "withdrawn"

_MERGE_KEYS = {"orders": merges.order_key, "spend": merges.campaign_day}


def record_changes(warehouse: Warehouse) -> None:
    """Append unrecorded table writes to each change feed, numbering them as deliveries from 0."""
    run_concurrently(
        warehouse.spark,
        [partial(_record_pending_changes, warehouse, feed) for feed in FEEDS],
    )


def _record_pending_changes(warehouse: Warehouse, feed: str) -> None:
    name = f"warehouse_{feed}"
    table = warehouse.table(name)
    change_feed = warehouse.table(change_feed_name(name))
    num_recorded = len(change_feed.appended_labels())
    for delivery, commit in enumerate(table.writes()[num_recorded:], num_recorded):
        added, withdrawn = (
            df.select(
                F.lit(delivery).alias("delivery"),
                F.lit(change_type).alias("change"),
                "*",
            )
            for df, change_type in zip(
                _diff_commit(table, commit, feed), (ADDED, WITHDRAWN)
            )
        )
        change_feed.append(added.unionByName(withdrawn), f"delivery_{delivery}")


def _diff_commit(
    table: Table, commit: Commit, feed: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows added and the rows removed by a commit."""
    previous_snapshot = table.read_through(commit.number - 1)
    if commit.is_full:
        return table.read_through(commit.number), previous_snapshot
    commit_rows = (
        table.showing(ACTION).read_commit(commit.label).fillna({"action": "inserted"})
    )
    added = commit_rows.filter(~F.col("action").isin("kept", "unchanged")).drop(
        "action"
    )
    updates = commit_rows.filter(F.col("action").isin("updated", "restated"))
    if updates.isEmpty():
        return added, previous_snapshot.limit(0)
    return added, merges.find_matching_rows(
        previous_snapshot, updates, _MERGE_KEYS[feed]()
    )
