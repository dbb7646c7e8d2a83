"""Post-load audits of the warehouse tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.jobs.steps import record_counts, run_concurrently
from truetally.operators.duplicates import find_duplicate_candidates
from truetally.operators.frames import literal_rows, union_all
from truetally.plans import audits
from truetally.schemas import text_columns
from truetally.sources.scratch import materialize
from truetally.sources.warehouse import Tables, Warehouse


def audit_warehouse(tables: Tables, target: Warehouse, as_of: datetime) -> DataFrame:
    """Run every audit and return the number of `findings` per `check_name`, including zeros.

    Failing rows are written to the `audit_*` tables of `target`, and counts to `audit_counts`.
    Audits do not modify their input, and findings never stop the remaining audits from running.
    """
    orders = tables["warehouse_orders"]
    spend = tables["warehouse_spend"]
    order_checks = {**audits.null_checks(), **audits.order_checks(as_of)}
    spend_checks = audits.spend_checks(as_of)
    row_audits = {
        "order_rows": partial(
            audits.failed_checks, orders, tables["channels"], order_checks
        ),
        "spend_rows": partial(
            audits.failed_checks, spend, tables["channels"], spend_checks
        ),
    }
    duplicate_candidates = materialize(
        find_duplicate_candidates(orders, ["transaction_id"])
    )
    table_audits = {
        "duplicate_order_keys": partial(
            audits.duplicate_order_keys, duplicate_candidates
        ),
        "duplicate_order_rows": partial(
            audits.duplicate_order_rows, duplicate_candidates
        ),
        "duplicate_spend_rows": partial(audits.duplicate_spend_rows, spend),
        "revenue_outliers": partial(audits.revenue_outliers, orders),
        "unknown_channels": partial(audits.unknown_channels, tables["staging_orders"]),
        "unknown_metrics": partial(audits.unknown_metrics, tables["warehouse_alerts"]),
    }

    def run_audit(name: str, audit_fn: Callable[[], DataFrame]) -> DataFrame:
        table = target.table(f"audit_{name}")
        table.replace(audit_fn())
        check_name = F.lit(name) if name in table_audits else F.col("check_name")
        return table.read().select(
            check_name.alias("check_name"), F.lit(True).alias("found")
        )

    steps = [
        partial(run_audit, *audit) for audit in (row_audits | table_audits).items()
    ]
    findings = run_concurrently(target.spark, steps)

    check_names = [(name,) for name in [*order_checks, *spend_checks, *table_audits]]
    all_checks = literal_rows(target.spark, check_names, text_columns("check_name"))
    counts = (
        union_all([all_checks, *findings])
        .groupBy("check_name")
        .agg(F.count("found").alias("findings"))
    )
    return record_counts(counts, target.table("audit_counts"), as_of)
