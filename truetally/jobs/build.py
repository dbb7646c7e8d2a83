"""Initial load of a warehouse from the three staging tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from truetally.jobs import load
from truetally.jobs.audit import audit_warehouse
from truetally.jobs.changes import record_changes
from truetally.jobs.ingest import mark_loaded, list_pending_landings
from truetally.jobs.steps import load_id_for, record_counts, run_concurrently
from truetally.operators.constraints import require_valid
from truetally.plans import cleaning
from truetally.plans.audits import row_counts
from truetally.plans.channel_reports import register_daily_views
from truetally.plans.channels import standard_channel_ids, standard_channels
from truetally.schemas import FEEDS
from truetally.sources.warehouse import Tables, Warehouse


def seed_channels(warehouse: Warehouse, given: DataFrame | None = None) -> DataFrame:
    """Write and return the `given` channels, falling back to existing, then standard, channels."""
    if given is not None:
        warehouse.table("channels").replace(given.hint("rebalance"), load_id_for(given))
    elif "channels" not in warehouse:
        return seed_channels(warehouse, standard_channels(warehouse.spark))
    return warehouse["channels"]


def delivery_id(staging: Tables, channels: DataFrame) -> str:
    """Return the commit label for loading or merging the three staging tables into a warehouse."""
    return load_id_for(*[staging[f"staging_{feed}"] for feed in FEEDS], channels)


def reconcile(staging: Tables, fact_tables: Tables) -> DataFrame:
    """Return the row counts of each staging table and its corresponding fact table."""
    tables = {}
    for feed in FEEDS:
        tables[f"staging_{feed}"] = staging[f"staging_{feed}"]
        tables[feed] = fact_tables[f"warehouse_{feed}"]
    return row_counts(tables)


def build_warehouse(
    staging: Tables, warehouse: Warehouse, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Log quality issues, load and audit the staged data, register daily views and `reconcile`.

    Channels supplied with the staging tables take precedence. Rerunning on the same input resumes
    an interrupted run without repeating any writes. With `strict`, nothing is written unless
    every staged row is valid.
    """
    pending_landings = list_pending_landings(warehouse) if warehouse == staging else []
    orders, spend, alerts = (staging[f"staging_{feed}"] for feed in FEEDS)
    channel_tables = [
        tables["channels"] for tables in (staging, warehouse) if "channels" in tables
    ]
    channels = (
        channel_tables[0] if channel_tables else standard_channels(warehouse.spark)
    )
    load_id = delivery_id(staging, channels)
    for feed, check in cleaning.CHECKS.items():
        if load.needs_load(warehouse.table(f"warehouse_{feed}"), load_id) and strict:
            require_valid(
                check(staging[f"staging_{feed}"], standard_channel_ids(channels))
            )

    channels = seed_channels(warehouse, channels)
    run_concurrently(
        warehouse.spark,
        [
            lambda: load.load_orders(orders, channels, warehouse, load_id),
            lambda: load.load_spend(spend, channels, warehouse, load_id),
            lambda: load.load_alerts(alerts, channels, warehouse, load_id),
            lambda: load.append_quality_log(orders, spend, warehouse, load_id, as_of),
        ],
    )
    record_changes(warehouse)
    if pending_landings:
        mark_loaded(warehouse, pending_landings[-1])

    facts = {f"warehouse_{feed}": warehouse[f"warehouse_{feed}"] for feed in FEEDS}
    audit_warehouse(
        {**facts, "channels": channels, "staging_orders": orders}, warehouse, as_of
    )
    register_daily_views(facts["warehouse_orders"], facts["warehouse_spend"], channels)
    return record_counts(
        reconcile(staging, facts), warehouse.table("row_counts"), as_of
    )
