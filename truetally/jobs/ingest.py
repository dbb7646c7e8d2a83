"""Ingestion of export files into the staging tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from truetally.jobs.steps import run_concurrently
from truetally.operators.frames import literal_rows, union_all
from truetally.operators.skew import join_skewed_lookup
from truetally.plans import exports
from truetally.schemas import EXPORT_LINES, FEEDS, text_columns
from truetally.sources.export_files import read_new_export_files
from truetally.sources.warehouse import Warehouse


def ingest_folder(folder: str, warehouse: Warehouse) -> None:
    """Recursively ingest the CSV files in a folder, skipping files already ingested."""
    _complete_pending_deliveries(warehouse)
    manifest = warehouse.table("export_manifest")
    for lines in read_new_export_files(warehouse.spark, folder, known=manifest.read()):
        _ingest_new_lines(lines, warehouse)
    if not manifest.commits():
        _ingest_new_lines(literal_rows(warehouse.spark, [], EXPORT_LINES), warehouse)


def ingest_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    """Ingest the lines whose file name is not yet in the manifest.

    New lines are parsed once into `landed_lines`, which populates every other table. This lets
    the next run complete an interrupted one, even if the source files no longer exist.
    """
    _complete_pending_deliveries(warehouse)
    manifest = warehouse.table("export_manifest")
    if manifest.commits():
        ingested_files = manifest.read().select("file_name").distinct()
        lines = join_skewed_lookup(lines, ingested_files, ["file_name"], "left_anti")
        if lines.isEmpty():
            return
    _ingest_new_lines(lines, warehouse)


def list_landings(warehouse: Warehouse) -> list[str]:
    """Return the commit labels of the batches ingested into staging, oldest first."""
    return warehouse.table("export_manifest").appended_labels()


def read_landed_tables(
    warehouse: Warehouse, labels: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the staging rows for the given `list_landings` labels, keyed by table name."""
    tables = {name: warehouse.table(name) for name in map(exports.staging_table, FEEDS)}
    return {
        name: union_all(map(table.read_commit, labels))
        for name, table in tables.items()
    }


def list_pending_landings(warehouse: Warehouse) -> list[str]:
    """Return the `list_landings` labels after the last one recorded by `mark_loaded`."""
    labels = list_landings(warehouse)
    last_loaded = warehouse.table("loaded_landings").last_label()
    return labels[labels.index(last_loaded) + 1 :] if last_loaded else labels


def mark_loaded(warehouse: Warehouse, label: str) -> None:
    """Record that the warehouse's own landings through `label` are loaded into its fact tables."""
    high_water_mark = literal_rows(warehouse.spark, [(label,)], text_columns("landing"))
    warehouse.table("loaded_landings").append(high_water_mark, label)


def route_parsed_lines(parsed: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Append parsed lines to the staging and quarantine tables, then upsert the manifest."""
    rows_by_table = exports.split_by_destination(parsed)
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.table(name).append, df, label)
            for name, df in rows_by_table.items()
        ],
    )
    manifest = warehouse.table("export_manifest")
    manifest.upsert(exports.build_manifest(parsed, manifest.read()), label)


def _ingest_new_lines(lines: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.table("landed_lines")
    table.append(
        exports.parse_lines(lines), f"delivery_{len(table.appended_labels()) + 1}"
    )
    _complete_pending_deliveries(warehouse)


def _complete_pending_deliveries(warehouse: Warehouse) -> None:
    table = warehouse.table("landed_lines")
    completed_labels = set(list_landings(warehouse))
    for label in table.appended_labels():
        if label not in completed_labels:
            route_parsed_lines(table.read_commit(label), warehouse, label)
