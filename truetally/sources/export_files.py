"""Batch and streaming readers that load a directory of CSV exports as numbered lines."""

import re
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from truetally.operators.broadcasting import broadcast_if_small
from truetally.schemas import EXPORT_LINES, FEEDS
from truetally.sources.filesystem import Folder, stream_reader
from truetally.sources.scratch import materialize

_EXPORT_READ_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz}",
    "recursiveFileLookup": "true",
}
_MAX_FILES_PER_DELIVERY = 50_000

# A file's feed is the first feed name that appears as a whole word in its base name or, failing
# that, in its path, e.g. `orders_2024-12-01.csv` or `orders/2024-12-01.csv`.
_FEED_NAME_PATTERN = f"(?<![a-z])({'|'.join(FEEDS)})(?![a-z])"


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recursively read CSV files as lines, each with its line number, feed and arrival time.

    Each file is identified by `file_name`, its path relative to `export_dir`.
    """
    return number_lines(
        _scan(
            spark.read.options(**_EXPORT_READ_OPTIONS),
            export_dir,
            Folder(spark, export_dir),
        )
    )


def read_new_export_files(
    spark: SparkSession, export_dir: str, known: DataFrame
) -> Iterator[DataFrame]:
    """Like `read_export_folder`, but open only the files whose `file_name` is not in `known`.

    Files are yielded in bounded batches because Spark's reader holds their paths on the driver.
    """
    root = Folder(spark, export_dir)
    listing_df = spark.read.format("binaryFile").load(
        export_dir, **_EXPORT_READ_OPTIONS
    )
    files_df = listing_df.select(
        "path", _relative_path(root, F.col("path")).alias("file_name")
    )
    new_files_df = files_df.join(known, "file_name", "left_anti").hint("rebalance")
    for batch in batched(new_files_df.toLocalIterator(), _MAX_FILES_PER_DELIVERY):
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in batch]
        yield number_lines(
            _scan(spark.read.options(**_EXPORT_READ_OPTIONS), paths, root)
        )


def stream_export_folder(
    spark: SparkSession, export_dir: str, **options: str | int
) -> DataFrame:
    """Stream the lines of incoming CSV files. Pass each micro-batch to `number_lines`."""
    reader = stream_reader(spark, options).options(**_EXPORT_READ_OPTIONS)
    return _scan(reader, export_dir, Folder(spark, export_dir))


def number_lines(scanned: DataFrame) -> DataFrame:
    """Assign per-file line numbers to freshly scanned lines, even if a file spans several splits.

    Only the per-split line counts are shuffled and sorted, not the lines themselves.
    """
    split_keys = ["file_name", "block_start"]
    indexed_df = materialize(
        scanned.withColumn("position", F.monotonically_increasing_id())
    )
    splits_df = indexed_df.groupBy(split_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets_df = materialize(
        splits_df.select(*split_keys, (cumulative_lines - F.col("last")).alias("shift"))
    )
    joined_df = indexed_df.join(broadcast_if_small(offsets_df), split_keys)
    return joined_df.withColumn("line_no", F.expr("position + shift")).select(
        EXPORT_LINES.names
    )


def _relative_path(root: Folder, path: Column) -> Column:
    return F.regexp_replace(path, f"^[^/]*(//[^/]*)?(/[^/]+){{{root.depth()}}}/", "")


def _scan(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], root: Folder
) -> DataFrame:
    # Spark percent-encodes paths but leaves `+` unescaped, which would decode to a space.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    basename_then_path = F.concat_ws(
        "/", F.substring_index("file_name", "/", -1), "file_name"
    )
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    lines_df = reader.text(paths).select(
        _relative_path(root, path).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("received_at"),
        F.col("value").alias("line_text"),
    )
    feed = F.regexp_extract(F.lower(basename_then_path), _FEED_NAME_PATTERN, 1)
    return lines_df.withColumn("feed", feed)
