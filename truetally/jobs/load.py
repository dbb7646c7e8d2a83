"""Full loads from the staging tables into the typed warehouse tables.

A load overwrites the clean table and its quarantine table. Writes are labeled with `load_id`, so
rerunning with the same id performs only the missing writes. With `strict`, a load that would reject
a row raises `ConstraintViolation` and writes nothing. Attempting to overwrite a table that contains
merged deliveries raises `HistoryAtRisk`.
"""

from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.operators.constraints import (
    select_valid_rows,
    is_valid,
    rejected,
    require_valid,
    compact_checked_rows,
)
from truetally.operators.numbering import next_free_id, with_row_numbers
from truetally.plans import cleaning, quality_log
from truetally.plans.channels import standard_channel_ids
from truetally.sources.scratch import cached
from truetally.sources.table import Table
from truetally.sources.warehouse import Warehouse


class HistoryAtRisk(RuntimeError):
    """Raised when a load would overwrite rows written by earlier merges."""


def needs_load(table: Table, load_id: str) -> bool:
    """Return whether the given load still needs to overwrite the table."""
    if all(commit.is_full for commit in table.writes()):
        return table.last_label() != load_id
    if table.has(load_id):
        return False
    raise HistoryAtRisk(
        f"{table.folder.path} holds merged deliveries; merge this one in too"
    )


def adopt_history(
    warehouse: Warehouse, name: str, history: DataFrame | None = None
) -> Table:
    """Return a table, seeding it from `history` or else any existing rows if it has no commits."""
    table = warehouse.table(name)
    if not table.commits() and (history is not None or name in warehouse):
        table.append(warehouse[name] if history is None else history, "history")
    return table


def load_orders(
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    strict: bool = False,
) -> DataFrame:
    """Write `warehouse_orders` and `quarantine_orders`; return the loaded rows."""
    checked = cleaning.check_orders(staged, standard_channel_ids(channels))
    return _load(checked, "orders", None, warehouse, load_id, strict)


def load_spend(
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    strict: bool = False,
) -> DataFrame:
    """Write `warehouse_spend` (ids from 1) and `quarantine_spend`; return the loaded rows."""
    checked = cleaning.check_spend(staged, standard_channel_ids(channels))
    return _load(checked, "spend", "spend_id", warehouse, load_id, strict)


def load_alerts(
    staged: DataFrame,
    channels: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    strict: bool = False,
) -> DataFrame:
    """Write `warehouse_alerts` (ids from 1) and `quarantine_alerts`; return the loaded rows."""
    checked = cleaning.check_alerts(staged, standard_channel_ids(channels))
    return _load(checked, "alerts", "alert_id", warehouse, load_id, strict)


def quarantine(
    checked: DataFrame, feed: str, warehouse: Warehouse, load_id: str | None = None
) -> DataFrame:
    """Write a feed's rejected rows, with their reasons, to `quarantine_<feed>` and return them."""
    table = warehouse.table(f"quarantine_{feed}")
    table.replace(rejected(checked).hint("rebalance"), load_id)
    return table.read()


def append_quality_log(
    staged_orders: DataFrame,
    staged_spend: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
) -> DataFrame:
    """Idempotently append a load's findings to `data_quality_log` and return those entries."""
    log = adopt_history(warehouse, "data_quality_log")
    if not log.has(load_id):
        entries = quality_log.build_load_log_entries(staged_orders, staged_spend)
        numbered = with_row_numbers(
            entries, "log_id", next_free_id(log.read(), "log_id")
        )
        log.append(
            numbered.withColumn("logged_at", timestamp_ntz_literal(as_of)), load_id
        )
    return log.read_commit(load_id)


def _load(
    checked: DataFrame,
    feed: str,
    id_column: str | None,
    warehouse: Warehouse,
    load_id: str,
    strict: bool,
) -> DataFrame:
    table = warehouse.table(f"warehouse_{feed}")
    if needs_load(table, load_id):
        # Assigning row numbers already materializes the checked rows, so skip caching in that case.
        context = cached(compact_checked_rows(checked))
        if id_column:
            context = nullcontext(
                with_row_numbers(
                    compact_checked_rows(checked), id_column, only=is_valid()
                )
            )
        with context as persisted_rows:
            if strict:
                require_valid(persisted_rows)
            quarantine(persisted_rows, feed, warehouse, load_id)
            table.replace(
                select_valid_rows(persisted_rows, *filter(None, [id_column])), load_id
            )
    return table.read()
