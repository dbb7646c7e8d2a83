"""Incremental update of an existing warehouse: merge a delivery, audit, and reconcile counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.functions.metrics import sum_or_zero
from truetally.jobs.audit import audit_warehouse
from truetally.jobs.merge import merge_delivery
from truetally.jobs.steps import load_id_for
from truetally.operators.frames import literal_rows, union_all
from truetally.plans import exports, merges
from truetally.schemas import ACTION, FEEDS, text_columns
from truetally.sources.export_files import read_export_folder
from truetally.sources.scratch import materialize
from truetally.sources.warehouse import Tables, Warehouse

_LOG_TABLE = "data_quality_log"
_COUNT_COLUMNS = (
    "rows_before",
    "rows_loaded",
    "rows_replaced",
    "rows_rejected",
    "rows_after",
)

# The merge key and amount column of each table that supports upserts.
_MERGE_SPECS = {
    "orders": (merges.order_key, "revenue"),
    "spend": (merges.campaign_day, "net_spend"),
}


def update_warehouse(
    warehouse: Warehouse, delivery: Tables | DataFrame | str, as_of: datetime
) -> DataFrame:
    """Merge staging tables, export lines or a folder of exports, and reconcile the row counts.

    Returns, for each `tbl`, the row counts (before, loaded, replaced, rejected and after) and total
    revenue or net spend as `amount_after`. These are stored in `delivery_counts`, so reapplying a
    delivery is a no-op that returns the original results.
    """
    if isinstance(delivery, str):
        delivery = read_export_folder(warehouse.spark, delivery)
    if isinstance(delivery, DataFrame):
        delivery = exports.split_by_destination(
            materialize(exports.parse_lines(delivery))
        )
        malformed = delivery[exports.QUARANTINE_TABLE]
        warehouse.table(exports.QUARANTINE_TABLE).append(
            malformed, load_id_for(malformed)
        )

    load_id = merge_delivery(delivery, warehouse, as_of)
    counts = warehouse.table("delivery_counts")
    if not counts.has(load_id):
        table_names = ["channels", *(f"warehouse_{feed}" for feed in FEEDS)]
        tables = {name: warehouse[name] for name in table_names}
        audit_warehouse(
            {**tables, "staging_orders": delivery["staging_orders"]}, warehouse, as_of
        )
        counts.append(_reconcile(warehouse, load_id), load_id)
    return counts.read_commit(load_id)


def _reconcile(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Compute each row count independently from stored data, so the counts can be cross-checked."""
    table_names = [*FEEDS, _LOG_TABLE]
    dfs = [
        literal_rows(
            warehouse.spark, [(name,) for name in table_names], text_columns("tbl")
        )
    ]
    for name in table_names:
        for kind, df in _rows_by_kind(warehouse, name, load_id).items():
            include_amount = kind == "rows_after" and name in _MERGE_SPECS
            amount = (
                [F.col(_MERGE_SPECS[name][1]).alias("amount")] if include_amount else []
            )
            dfs.append(
                df.select(F.lit(name).alias("tbl"), F.lit(kind).alias("kind"), *amount)
            )

    return (
        union_all(dfs)
        .groupBy("tbl")
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in _COUNT_COLUMNS],
            F.when(F.col("tbl").isin(*_MERGE_SPECS), sum_or_zero("amount")).alias(
                "amount_after"
            ),
        )
    )


def _rows_by_kind(
    warehouse: Warehouse, name: str, load_id: str
) -> dict[str, DataFrame]:
    table = warehouse.table(name if name == _LOG_TABLE else f"warehouse_{name}")
    commit = table.commit_of(load_id)
    before = table.read_through(commit.number - 1)
    loaded = table.read_commit(load_id)
    dfs = {"rows_before": before, "rows_after": table.read_through(commit.number)}
    if name != _LOG_TABLE:
        dfs["rows_rejected"] = warehouse.table(f"quarantine_{name}").read_commit(
            load_id
        )
    if commit.is_full:
        dfs["rows_replaced"] = before
    elif name in _MERGE_SPECS:
        merge_key, amount_col = _MERGE_SPECS[name]
        loaded = warehouse.table(f"incoming_{name}").read_commit(load_id)
        written = table.showing(ACTION).read_commit(load_id)
        updates = written.filter(~F.col("action").isin("kept", "inserted"))
        dfs["rows_replaced"] = merges.find_matching_rows(
            before, updates, merge_key(), [amount_col]
        )
    return {**dfs, "rows_loaded": loaded}
