"""Parse export file lines into staging rows and run file-level checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.csv_lines import csv_fields, parse_header
from truetally.operators.numbering import running_total
from truetally.operators.skew import join_skewed_lookup
from truetally.schemas import EXPORT_LINES, FEEDS
from truetally.sources.scratch import materialize

QUARANTINE_TABLE = "quarantine_lines"

_LINES_PER_BLOCK = 10_000

# SHA-256 digests are aggregated in chunks of 15 hex digits, the most that always fit in a long.
_DIGEST_CHUNK_STARTS = (1, 16, 31, 46)


def staging_table(feed: str) -> str:
    """Return the staging table name for a feed."""
    return f"staging_{feed}"


def _expected_columns() -> Column:
    """Return the expected column names for each line's feed, or null for an unknown feed."""
    return F.coalesce(
        *[
            F.when(F.col("feed") == feed, F.lit(schema.names))
            for feed, schema in FEEDS.items()
        ]
    )


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a `status` and `destination`. Staged lines get `fields` instead of raw text.

    Headers and empty lines have a null `status` and `destination`. Fields map to columns by
    position; the header is ignored.
    """
    with_fields = lines.withColumn("fields", csv_fields(F.col("line_text")))
    expected = _expected_columns()
    status = (
        F.when(expected.isNull(), "unknown_feed")
        .when(F.col("fields").isNull(), "bad_quoting")
        .when(F.size("fields") != F.size(expected), "wrong_field_count")
        .otherwise("staged")
    )
    is_staged = F.col("status") == "staged"
    destination = F.when(is_staged, F.concat(F.lit(staging_table("")), "feed")).when(
        ~is_staged, QUARANTINE_TABLE
    )
    return with_fields.withColumn("status", F.when(_is_data_line(), status)).select(
        *[name for name in EXPORT_LINES.names if name != "line_text"],
        F.when(~is_staged.eqNullSafe(True), F.col("line_text")).alias("line_text"),
        "status",
        F.when(is_staged, F.col("fields")).alias("fields"),
        destination.alias("destination"),
    )


def staging_rows(parsed: DataFrame, feed: str, *extra_columns: str) -> DataFrame:
    """Return a feed's well-formed lines in its all-string schema, plus `extra_columns`."""
    values = [
        F.get("fields", index).alias(name)
        for index, name in enumerate(FEEDS[feed].names)
    ]
    return parsed.filter(F.col("destination") == staging_table(feed)).select(
        *values, *extra_columns
    )


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that cannot be staged, with their raw text and source metadata."""
    return parsed.filter(F.col("destination") == QUARANTINE_TABLE).select(
        *EXPORT_LINES.names, "status"
    )


def split_by_destination(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split parsed lines into the three staging tables and the quarantine table, keyed by name."""
    staged = {staging_table(feed): staging_rows(parsed, feed) for feed in FEEDS}
    return {**staged, QUARANTINE_TABLE: malformed_lines(parsed)}


def line_outcomes(parsed: DataFrame) -> DataFrame:
    """Return each data line's parse status, with its values as `field_1`, `field_2` and so on."""
    max_fields = max(map(len, FEEDS.values()))
    fields = [
        F.get("fields", index).alias(f"field_{index + 1}")
        for index in range(max_fields)
    ]
    return parsed.filter(F.col("destination").isNotNull()).select(
        "file_name", "line_no", "feed", "status", *fields
    )


def build_manifest(parsed: DataFrame, previous_manifest: DataFrame) -> DataFrame:
    """Return line counts for each file in `parsed`, adding its counts from `previous_manifest`."""
    file_keys = ["file_name", "feed"]
    batch_manifest = parsed.groupBy(file_keys).agg(
        F.min("received_at").alias("received_at"),
        F.count("status").alias("data_lines"),
        F.count_if(F.col("status") == "staged").alias("staged_lines"),
        F.count_if(F.col("status") != "staged").alias("quarantined_lines"),
    )
    counts = [
        F.sum(name).alias(name)
        for name in batch_manifest.columns
        if name.endswith("_lines")
    ]
    return (
        previous_manifest.join(batch_manifest, file_keys, "left_semi")
        .unionByName(batch_manifest)
        .groupBy(file_keys)
        .agg(F.min("received_at").alias("received_at"), *counts)
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Report missing, unexpected and misplaced columns in each file's header."""
    headers = lines.filter((F.col("line_no") == 1) & F.col("feed").isin(*FEEDS)).select(
        "file_name",
        _expected_columns().alias("expected"),
        parse_header("line_text").alias("found"),
    )
    header_columns = headers.withColumn(
        "column_name", F.explode(F.array_union("expected", "found"))
    )

    def get_position(array_column: str) -> Column:
        return F.nullif(
            F.array_position(array_column, F.col("column_name")), F.lit(0)
        ).cast("int")

    expected = get_position("expected")
    found = get_position("found")
    finding = (
        F.when(found.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("misplaced")
    )
    return header_columns.filter(~expected.eqNullSafe(found)).select(
        "file_name",
        "column_name",
        finding.alias("finding"),
        expected.alias("expected_position"),
        found.alias("found_position"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same data lines, in the same order, as an earlier file."""
    arrivals = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    files = materialize(_content_digests(lines).join(arrivals, "file_name"))
    content_keys = ["data_lines", "digest"]
    earliest_file = F.min(F.struct("received_at", "file_name"))["file_name"]
    originals = files.groupBy(content_keys).agg(
        earliest_file.alias("original_file_name")
    )
    return (
        join_skewed_lookup(files, originals, content_keys, "inner")
        .filter(F.col("file_name") != F.col("original_file_name"))
        .select("file_name", "original_file_name", "data_lines")
    )


def _content_digests(lines: DataFrame) -> DataFrame:
    """Compute a `data_lines` count and an order-sensitive 240-bit `digest` for each file with data.

    Each line is hashed together with its rank, so the hashes can be combined in any order without
    moving a whole file into one partition.
    """
    data_lines = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    block = F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    hashed = running_total(data_lines, ["file_name"], block, "line_no").select(
        "file_name",
        F.sha2(F.concat_ws(":", "running_total", "line_text"), 256).alias("hash"),
    )
    digest_chunks = [
        F.bit_xor(F.conv(F.substring("hash", start, 15), 16, 10).cast("long"))
        for start in _DIGEST_CHUNK_STARTS
    ]
    return hashed.groupBy("file_name").agg(
        F.count("*").alias("data_lines"), F.array(*digest_chunks).alias("digest")
    )
