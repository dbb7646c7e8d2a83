"""Command-line interface: one subcommand per job, plus `query` for the named queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from truetally.jobs import (
    audit,
    build,
    dashboard,
    ingest,
    merge,
    publish,
    quality,
    update,
)
from truetally.jobs.load import HistoryAtRisk
from truetally.operators.constraints import ConstraintViolation
from truetally.queries import catalog
from truetally.session import build_session
from truetally.sources.database import Database
from truetally.sources.warehouse import Warehouse
from truetally.streaming.ingest import start_folder_ingest
from truetally.streaming.live_tables import LIVE_TABLES, start_live_table

_MAX_DISPLAY_ROWS = 50

# Argument definitions by parameter name; each command accepts those in its function signature.
_ARGUMENTS = {
    "exports": ("exports", {"help": "folder of CSV exports"}),
    "source": ("source", {"help": "folder of tables to read"}),
    "target": ("target", {"help": "warehouse folder to write to; may be the source"}),
    "query": (
        "query",
        {"choices": catalog(), "metavar": "query", "help": "see `queries`"},
    ),
    "table": ("table", {"help": "name of a table in the target"}),
    "name": (
        "name",
        {"help": "name of an orders table in the catalog or the database"},
    ),
    "jdbc_url": ("--jdbc-url", {"help": "read the table from this database instead"}),
    "spread": (
        "--spread",
        {"help": "integer SQL expression by which to read it in parallel"},
    ),
    "live_table": ("live_table", {"choices": LIVE_TABLES}),
    "as_of": (
        "--as-of",
        {
            "type": datetime.fromisoformat,
            "help": "the run's clock, by default now",
        },
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail rather than quarantine a row"},
    ),
    "every": (
        "--every",
        {"help": "keep running at this interval, such as '5 minutes'"},
    ),
    "batch_bytes": (
        "--batch-bytes",
        {"type": int, "help": "the most input bytes per batch"},
    ),
    "output": (
        "--output",
        {"help": "new Parquet folder for the result; else it is shown"},
    ),
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _batch_options(batch_bytes: int | None) -> dict[str, int]:
    return {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}


def _ingest(exports: str, target: Warehouse) -> None:
    """Ingest new CSV exports into the staging tables."""
    build.seed_channels(target)
    ingest.ingest_folder(exports, target)
    _show(target["export_manifest"])


def _check(source: Warehouse, target: Warehouse, as_of: datetime) -> None:
    """Validate the staged orders and write the flagged issues report."""
    run = quality.report_issues(
        source.as_stored("staging_orders"), target.reports_path, as_of
    )
    _show(quality.publish_breakdown(run.issues, target, as_of))
    print(f"{run.total} issues {run.per_stage} in {run.report_path}")


def _check_table(
    name: str,
    target: Warehouse,
    as_of: datetime,
    jdbc_url: str | None,
    spread: str | None,
) -> None:
    """Validate a catalog or JDBC orders table and write the flagged issues report."""
    config = None
    if jdbc_url:
        config = (
            Database(jdbc_url, spread) if spread else Database(jdbc_url, "0", slices=1)
        )
    run = quality.check_table(target.spark, name, target.reports_path, as_of, config)
    print(f"{run.total} issues {run.per_stage} in {run.report_path}")


def _build(source: Warehouse, target: Warehouse, as_of: datetime, strict: bool) -> None:
    """Log data quality issues, load the staging tables and audit the result."""
    _show(build.build_warehouse(source, target, as_of, strict))


def _merge(source: Warehouse, target: Warehouse, as_of: datetime) -> None:
    """Merge staged orders, spend and alerts into an existing warehouse."""
    merge.merge_landings(source, target, as_of)


def _update(exports: str, target: Warehouse, as_of: datetime) -> None:
    """Merge a folder of CSV exports as one delivery, then audit and reconcile the result."""
    _show(update.update_warehouse(target, exports, as_of))


def _audit(source: Warehouse, target: Warehouse, as_of: datetime) -> None:
    """Audit the warehouse tables and write the findings."""
    _show(audit.audit_warehouse(source, target, as_of))


def _publish(source: Warehouse, target: Warehouse) -> None:
    """Write the daily, monthly and all-time channel reports."""
    publish.publish_reports(*source.facts(), target)
    _show(target["report_channel_roas"])


def _datasets(source: Warehouse, target: Warehouse, as_of: datetime) -> None:
    """Publish the dashboard datasets as plain Parquet and the daily views to the catalog."""
    for name in publish.publish_datasets(source, target, as_of):
        print(target.published_path(name))


def _dashboard(exports: str, target: Warehouse, as_of: datetime) -> None:
    """Run the end-to-end pipeline from CSV exports to the channel dashboard."""
    _show(dashboard.exports_to_dashboard(exports, target, as_of))


def _watch(
    exports: str, target: Warehouse, every: str | None, batch_bytes: int | None
) -> None:
    """Ingest CSV exports as a stream."""
    build.seed_channels(target)
    start_folder_ingest(
        exports, target, every, **_batch_options(batch_bytes)
    ).awaitTermination()


def _stream(
    live_table: str,
    source: Warehouse,
    target: Warehouse,
    every: str | None,
    batch_bytes: int | None,
) -> None:
    """Update a live table by streaming from the source tables."""
    options = _batch_options(batch_bytes)
    start_live_table(live_table, source, target, every, **options).awaitTermination()


def _compact(target: Warehouse, table: str) -> None:
    """Compact a table's small commits into a single commit."""
    target.table(table).compact()


def _query(query: str, source: Warehouse, as_of: datetime, output: str | None) -> None:
    """Run a named query."""
    query_fn = catalog()[query]
    kwargs = (
        {"as_of": as_of} if "as_of" in inspect.signature(query_fn).parameters else {}
    )
    result_df = query_fn(source.spark, source.root, **kwargs)
    if output:
        result_df.write.parquet(output)
    else:
        _show(result_df)


def _queries() -> None:
    """List the named queries."""
    for name, query_fn in catalog().items():
        print(f"{name:30} {inspect.getdoc(query_fn)}")


_COMMANDS: Sequence[Callable[..., None]] = (
    _ingest,
    _check,
    _check_table,
    _build,
    _merge,
    _update,
    _audit,
    _publish,
    _datasets,
    _dashboard,
    _watch,
    _stream,
    _compact,
    _query,
    _queries,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="truetally")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__[1:].replace("_", "-")
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            flag, settings = _ARGUMENTS[parameter]
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    for name in {"source", "target"} & arguments.keys():
        arguments[name] = Warehouse(spark or build_session(), arguments[name])
    if "as_of" in arguments and arguments["as_of"] is None:
        arguments["as_of"] = datetime.now().replace(microsecond=0)
        print(f"running as of {arguments['as_of'].isoformat()}", file=sys.stderr)
    try:
        command(**arguments)
    except (ConstraintViolation, HistoryAtRisk) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
