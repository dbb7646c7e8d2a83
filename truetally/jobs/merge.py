"""Incrementally merge a new delivery into existing warehouse tables.

The fact tables are partitioned by month. A merge reads only keys and dates to find the affected
partitions and overwrites just those, atomically: an interrupted run leaves either the old table or
the new one. Rejected rows are appended to the quarantine tables and have no other effect.

Each merge takes a `history` DataFrame that initializes the table if it has never been written.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.jobs import ingest
from truetally.jobs.build import delivery_id
from truetally.jobs.changes import record_changes
from truetally.jobs.load import adopt_history, append_quality_log
from truetally.jobs.steps import run_concurrently
from truetally.operators.broadcasting import distinct_values_by_hash
from truetally.operators.constraints import (
    select_valid_rows,
    rejected,
    compact_checked_rows,
)
from truetally.operators.numbering import next_free_id, with_row_numbers
from truetally.plans import cleaning, merges
from truetally.plans.channels import standard_channel_ids
from truetally.schemas import ACTION, text_columns
from truetally.sources.scratch import cached
from truetally.sources.table import Table
from truetally.sources.warehouse import Tables, Warehouse


def merge_landings(source: Warehouse, warehouse: Warehouse, as_of: datetime) -> None:
    """Merge each landing in `source` as a separate delivery, or its staging tables if it has none.

    This allows a source to be merged repeatedly as new exports arrive.
    """
    if not ingest.list_landings(source):
        merge_delivery(source, warehouse, as_of)
    in_place = source == warehouse
    for label in (
        ingest.list_pending_landings(source)
        if in_place
        else ingest.list_landings(source)
    ):
        merge_delivery(ingest.read_landed_tables(source, [label]), warehouse, as_of)
        if in_place:
            ingest.mark_loaded(warehouse, label)


def merge_delivery(delivery: Tables, warehouse: Warehouse, as_of: datetime) -> str:
    """Merge the three staging tables and update the quality log, daily revenue and change feeds.

    Returns the load ID, which is derived from the delivery's contents. Reapplying a delivery is a
    no-op, and a new delivery is applied regardless of its `as_of`.
    """
    channels = warehouse["channels"]
    load_id = delivery_id(delivery, channels)
    staged_orders = delivery["staging_orders"]

    def merge_orders_and_revenue() -> None:
        table = adopt_history(warehouse, "warehouse_orders")
        if not table.has(load_id):
            existing = table.read()
            last_load_id = table.last_label()
            args = staged_orders, channels, warehouse, load_id
            shared = merges.overlap(
                existing, _validate_delivery("orders", *args), merges.order_key()
            )
            refresh_daily_revenue(existing, *args, last_load_id, shared)
            upsert_orders(None, *args, shared)

    staged_spend = delivery["staging_spend"]
    run_concurrently(
        warehouse.spark,
        [
            merge_orders_and_revenue,
            partial(merge_spend, None, staged_spend, channels, warehouse, load_id),
            partial(
                append_alerts,
                None,
                delivery["staging_alerts"],
                channels,
                warehouse,
                load_id,
            ),
            partial(
                append_quality_log,
                staged_orders,
                staged_spend,
                warehouse,
                load_id,
                as_of,
            ),
        ],
    )
    record_changes(warehouse)
    return load_id


def upsert_orders(
    history: DataFrame | None,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Upsert into `warehouse_orders` and return the resulting snapshot with each row's `action`.

    `shared` is an optional precomputed `merges.overlap` of the table and the validated delivery.
    """
    write_fn = partial(store_orders, shared=shared)
    return _merge("orders", write_fn, history, staged, channels, warehouse, load_id)


def merge_spend(
    history: DataFrame | None,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
) -> DataFrame:
    """Merge into `warehouse_spend` and return the resulting snapshot with each row's `action`."""
    return _merge("spend", store_spend, history, staged, channels, warehouse, load_id)


def append_alerts(
    history: DataFrame | None,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
) -> DataFrame:
    """Append to `warehouse_alerts` and return the resulting snapshot with each row's `action`.

    Alerts have no natural key, so they are never matched, updated or deduplicated.
    """
    return _merge(
        "alerts", _store_alerts, history, staged, channels, warehouse, load_id
    )


def insert_orders(
    history: DataFrame | None,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
) -> DataFrame:
    """Insert into `warehouse_orders` and return it, quarantining orders whose ID already exists."""
    table = adopt_history(warehouse, "warehouse_orders", history)
    if not table.has(load_id):
        checked = cleaning.check_new_orders(
            staged, table.read(), standard_channel_ids(channels)
        )
        with cached(compact_checked_rows(checked)) as check_results:
            _quarantine("orders", check_results, warehouse, load_id)
            table.append(select_valid_rows(check_results), load_id)
    return table.read()


def store_orders(
    table: Table,
    incoming: DataFrame,
    label: str,
    withdrawn: DataFrame | None = None,
    shared: DataFrame | None = None,
) -> None:
    """Upsert validated orders by ID and delete existing orders whose ID is in `withdrawn`."""
    key = merges.order_key()
    if withdrawn is None:
        _rewrite_months(
            table, incoming, incoming, key, merges.merge_orders, label, shared
        )
        return

    def delete_and_upsert(
        existing: DataFrame, orders: DataFrame, shared: DataFrame
    ) -> DataFrame:
        return merges.merge_orders(
            merges.without(existing, withdrawn, key), orders, shared
        )

    affected_ids = incoming.select("transaction_id").union(
        withdrawn.select("transaction_id")
    )
    _rewrite_months(table, incoming, affected_ids, key, delete_and_upsert, label)


def store_spend(table: Table, incoming: DataFrame, label: str) -> None:
    """Write validated spend with IDs above the current max, replacing restated campaign days."""
    merge_fn = partial(
        merges.merge_spend, first_id=next_free_id(table.read(), "spend_id")
    )
    _rewrite_months(table, incoming, incoming, merges.campaign_day(), merge_fn, label)


def refresh_daily_revenue(
    existing: DataFrame,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    last_load_id: str | None = None,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Update `daily_revenue` for the days a delivery affects and return the changed totals.

    Args:
        existing: the orders before the delivery.
        last_load_id: the load that wrote `existing`. Unless it was also the last load to update
            `daily_revenue`, that table is first rebuilt from `existing`.
        shared: an optional precomputed `merges.overlap` of `existing` and the validated delivery.
    """
    ledger = warehouse.table("daily_revenue")
    changelog = warehouse.table("daily_revenue_changes")
    if not changelog.has(load_id):
        if last_load_id is None or ledger.last_label() != last_load_id:
            ledger.replace(merges.revenue_ledger(existing, channels))
        incoming = _validate_delivery("orders", staged, channels, warehouse, load_id)
        changed_days = merges.ledger_changes(
            ledger.read(), existing, incoming, channels, shared
        )
        changelog.append(changed_days, load_id)
    changes = changelog.read_commit(load_id)
    updated_totals = changes.select("order_date", "channel_name", "new.*")
    ledger.upsert(updated_totals, load_id, remove=F.col("order_count") == 0)
    return merges.filter_revenue_changes(changes)


def _merge(
    feed: str,
    write_fn: Callable[[Table, DataFrame, str], None],
    history: DataFrame | None,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
) -> DataFrame:
    table_name = f"warehouse_{feed}"
    table = warehouse.table(table_name)
    if not table.has(load_id):
        validate = partial(
            _validate_delivery, feed, staged, channels, warehouse, load_id
        )
        init_table = partial(adopt_history, warehouse, table_name, history)
        write_fn(*run_concurrently(warehouse.spark, [init_table, validate]), load_id)

    commit = table.commit_of(load_id)
    snapshot = (
        table.showing(ACTION)
        .showing(text_columns("commit"))
        .read_through(commit.number)
    )
    in_this_commit = F.concat(F.lit("commit="), "commit") == commit.folder_name
    action = F.coalesce(F.when(in_this_commit, F.col("action")), F.lit("kept"))
    return snapshot.withColumn("action", action).drop("commit")


def _store_alerts(table: Table, incoming: DataFrame, label: str) -> None:
    numbered = with_row_numbers(
        incoming, "alert_id", next_free_id(table.read(), "alert_id")
    )
    table.append(numbered.withColumn("action", F.lit("inserted")), label)


def _rewrite_months(
    table: Table,
    incoming: DataFrame,
    affected_keys: DataFrame,
    merge_key: Column,
    merge_fn: Callable[..., DataFrame],
    label: str,
    shared: DataFrame | None = None,
) -> None:
    """Merge into the monthly partitions that receive `incoming` rows or contain an affected key.

    Key hashes are enough to find the partitions: a collision only rewrites a month unchanged.
    """
    month = table.layout.period
    key_hash = F.xxhash64(merge_key)
    month_start = month.start().alias(month.column)
    existing = table.read()
    shared = (
        merges.overlap(existing, affected_keys, merge_key) if shared is None else shared
    )
    matched_months = distinct_values_by_hash(existing, month_start, key_hash, shared)
    affected_months = month.starts_in(
        matched_months.union(incoming.select(month_start))
    )
    merged = merge_fn(table.read_periods(affected_months), incoming, shared=shared)
    table.replace_periods(merged, affected_months, label)


def _validate_delivery(
    feed: str,
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
) -> DataFrame:
    """Validate a delivery once, quarantine rejected rows, and store and return the valid ones."""
    incoming = warehouse.table(f"incoming_{feed}")
    if not incoming.has(load_id):
        checked = cleaning.CHECKS[feed](staged, standard_channel_ids(channels))
        with cached(compact_checked_rows(checked)) as check_results:
            _quarantine(feed, check_results, warehouse, load_id)
            incoming.replace(select_valid_rows(check_results), load_id)
    return incoming.read_commit(load_id)


def _quarantine(
    feed: str, checked: DataFrame, warehouse: Warehouse, load_id: str
) -> None:
    warehouse.table(f"quarantine_{feed}").append(
        rejected(checked).hint("rebalance"), load_id
    )
