"""Write pages to ZIP-packaged web archives (WACZ) and read records without extracting them.

A package contains an uncompressed WARC member and its CDXJ index. Reading takes two steps. First,
each package's directory and index are parsed into rows of record locations. Those rows, optionally
filtered, are then repartitioned by byte range, and each task fetches only the ranges it needs.

Tasks access packages through Arrow file systems: a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import json
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from truetally.llm import warc, zip_directory
from truetally.llm.columns import broadcast_if_small
from truetally.llm.zip_directory import ArchiveError
from truetally.operators.skew import join_skewed_lookup
from truetally.sources.scratch import materialize

_PACKAGES_SCHEMA = pa.schema({"package": pa.string(), "records": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_WARC_NAME = "data.warc.gz"
# Records that start in the same byte range of this size are fetched by one task, and adjacent
# records are coalesced into a single request.
_RANGE_BYTES = 2**20
_BATCH_BYTES = 2**22


def write_packages(
    pages: DataFrame, directory: str, captured_at: datetime, max_records: int = 200_000
) -> DataFrame:
    """Write a record per row of `pages` (`page_id`, `url`, `html`) and return `list_packages`.

    Pages are deduplicated by html: the one with the largest id is written as a response and the
    rest as revisits. Rows tied on that id are all responses, and null ids sort first. Null html is
    treated as empty, and a null URL becomes `about:blank`. Empty input produces no packages.

    Each task attempt uses new file names and Spark commits the package manifest last, so a lost
    executor can leave orphaned files but no extra records. The directory must not already contain
    a manifest.

    Args:
        max_records: the maximum records per package. Each package's index is sorted in memory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("digest", F.unhex(F.sha1("payload")))
    duplicates = materialize(
        df.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    row_bytes = 128 + F.coalesce(F.octet_length("original.url"), F.lit(0))
    is_revisit = F.expr(
        "copies IS NOT NULL AND page_id IS DISTINCT FROM original.page_id"
    )
    records = df.join(
        broadcast_if_small(duplicates, row_bytes), "digest", "left"
    ).select(
        "page_id",
        "url",
        "digest",
        F.length("payload").alias("payload_bytes"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("original")).alias("revisits"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in groupby(
            enumerate(_rows(batches)), lambda item: item[0] // max_records
        ):
            path = f"{directory}/{uuid4().hex}.wacz"
            count = _write_package(map(itemgetter(1), chunk), path, captured_at)
            yield pa.RecordBatch.from_pylist(
                [{"package": path, "records": count}], _PACKAGES_SCHEMA
            )

    records.mapInArrow(
        write_partition, from_arrow_schema(_PACKAGES_SCHEMA)
    ).write.parquet(f"{directory}/packages")
    return list_packages(pages.sparkSession, directory)


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest committed by `write_packages`: each `package` path and `records` count."""
    return spark.read.schema(from_arrow_schema(_PACKAGES_SCHEMA)).parquet(
        f"{directory}/packages"
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's `url`, `package`, and `offset` and `length` in that package.

    `packages` needs only a `package` column, so it may list archives written by other tools.
    Indexes may be stored, deflated or gzipped. A corrupt package or a deflated WARC member raises
    an error.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(
            _read_index_entries(row["package"]) for row in _rows(batches)
        )
        return _to_record_batches(entries, _INDEX_SCHEMA, "url")

    partitioned = _repartition_for_io(
        packages.select("package").dropna(), F.col("package")
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from `read_index`.

    Returns `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `payload_digest` and
    `payload`, which is empty for a revisit.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_package = groupby(_rows(batches), itemgetter("package"))
        raw_records = chain.from_iterable(
            _fetch_byte_ranges(path, entries) for path, entries in by_package
        )
        return _to_record_batches(
            map(warc.decode_record, raw_records), _RECORDS_SCHEMA, "payload"
        )

    ranges = index.select("package", "offset", "length")
    partitioned = _repartition_for_io(
        ranges, F.col("package"), F.floor(F.col("offset") / _RANGE_BYTES)
    )
    sorted_ranges = partitioned.sortWithinPartitions("package", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses and replace `payload` with its full size, `payload_bytes`.

    `refers_to` is the page id of a revisit's original response. Both columns are null for a
    revisit whose response is missing from `records`.
    """
    with_size = records.withColumn(
        "payload_bytes", F.length("payload").cast("long")
    ).drop("payload")
    metadata = materialize(with_size)
    is_revisit = F.col("record_type").eqNullSafe(warc.REVISIT)
    originals = metadata.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals = originals.agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes")
    resolved = join_skewed_lookup(revisits, originals, ["refers_to_record"], "left")
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _repartition_for_io(df: DataFrame, *keys: Column) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, I/O-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def _write_package(pages: Iterable[dict], path: str, captured_at: datetime) -> int:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    output = filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=_RANGE_BYTES
    )
    with output, zipfile.ZipFile(output, "w") as package:
        with package.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as member:
            for page in pages:
                record = warc.encode_record(page, captured_at)
                index_lines.append(
                    _format_cdxj_line(page, captured_at, size, len(record))
                )
                size += member.write(record)
                checksum.update(record)
        index = b"".join(sorted(index_lines))
        package.writestr(
            "indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, compresslevel=1
        )
        resources = [
            _resource_descriptor(f"archive/{_WARC_NAME}", size, checksum.hexdigest()),
            _resource_descriptor(
                "indexes/index.cdxj", len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _resource_descriptor(path: str, size: int, sha256: str) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{sha256}"}


def _format_cdxj_line(
    page: dict, captured_at: datetime, offset: int, length: int
) -> bytes:
    """Format a CDXJ line with the reversed-host URL key, timestamp and record location."""
    url = warc.target_uri(page["url"])
    host, _, url_path = url.lower().split("://", 1)[-1].partition("/")
    entry = {
        "url": url,
        "mime": "warc/revisit" if page["revisits"] else "text/html",
        "status": 200,
        "digest": f"sha1:{warc.encode_base32(page['digest'])}",
        "filename": _WARC_NAME,
        "offset": offset,
        "length": length,
    }
    key = f"{','.join(reversed(host.split('.')))})/{url_path}"
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}\n".encode()


def _read_index_entries(path: str) -> Iterator[dict]:
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        members = zip_directory.read_directory(file)
        indexes = [
            name for name in members if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name)
        ]
        if not indexes:
            raise ArchiveError(f"{path} has no index")
        for name in indexes:
            for line in zip_directory.read_lines(
                file, members[name], name.endswith(".gz")
            ):
                if not line.strip() or line.startswith(b"!meta "):
                    continue
                entry = json.loads(line.split(b" ", 2)[2])
                member = members.get(f"archive/{entry['filename']}")
                offset, length = int(entry["offset"]), int(entry["length"])
                if not member or member.method != zip_directory.STORED:
                    raise ArchiveError(
                        f"{path} does not hold {entry['filename']} uncompressed"
                    )
                if not 0 <= offset <= offset + length <= member.size:
                    raise ArchiveError(
                        f"the index of {path} points outside {entry['filename']}"
                    )
                start = member.start + offset
                yield {
                    "package": path,
                    "url": entry["url"],
                    "offset": start,
                    "length": length,
                }


def _fetch_byte_ranges(path: str, entries: Iterable[dict]) -> Iterator[bytes]:
    """Yield the bytes for offset-sorted index entries, coalescing nearby reads into one request."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        for _, group in groupby(entries, lambda entry: entry["offset"] // _RANGE_BYTES):
            ranges = [
                (entry["offset"], entry["offset"] + entry["length"]) for entry in group
            ]
            base_offset = ranges[0][0]
            data = file.read_at(
                max(end for _, end in ranges) - base_offset, base_offset
            )
            yield from (
                data[start - base_offset : end - base_offset] for start, end in ranges
            )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, sizing_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches, estimating row size from `sizing_field`'s length."""
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += 256 + len(row[sizing_field])
        if estimated_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
