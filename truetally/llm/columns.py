"""Column expressions and join hints shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_BYTES_SETTING = "spark.truetally.maxBroadcastBytes"


def document_key() -> Column:
    """Build a composite key of ID and text hash, to identify documents with null or duplicate IDs.

    Keys sort by ID with nulls last, and key equality is null-safe.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Return each `document` key with its full `row` as a struct, to avoid column name clashes."""
    return documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of `doc_id` as text, modulo `num_folds`, is `fold`. Null for a null ID."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once, even inside a higher-order function."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its total size is within the limit."""
    max_bytes = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)
    )
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= int(max_bytes) else df
