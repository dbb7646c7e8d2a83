"""Streaming ingestion of export files.

A stream tracks processed files in its own checkpoint, so a warehouse must ingest exports from
either a single stream or the batch job, but not both.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from truetally.jobs.ingest import route_parsed_lines
from truetally.plans.exports import parse_lines
from truetally.sources.export_files import number_lines, stream_export_folder
from truetally.sources.warehouse import Warehouse
from truetally.streaming.runner import start


def start_folder_ingest(
    folder: str, warehouse: Warehouse, every: str | None = None, **options: str | int
) -> StreamingQuery:
    """Ingest each new CSV file in a folder into the staging tables and `export_manifest`."""
    export_stream = stream_export_folder(warehouse.spark, folder, **options)
    return _start(export_stream, number_lines, warehouse, every)


def start_line_ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of numbered lines. A file's lines may span multiple micro-batches."""
    return _start(lines, lambda batch_df: batch_df, warehouse, every)


def _start(
    stream: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    landing_table = warehouse.table("landed_lines")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        landing_table.append(parse_lines(to_lines(batch_df)), label)
        route_parsed_lines(landing_table.read_commit(label), warehouse, label)

    return start(stream, warehouse, "export_manifest", write_batch, every)
