"""Test lossless WACZ round trips and reading packages created by other writers."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import LARGE_SCALE_CONF, random_text, with_conflicting_columns
from tests.support import row_multiset, create_df, rows, settings
from truetally.llm import queries, warc, web_archive
from truetally.llm.zip_directory import ArchiveError, read_directory, read_lines

# The third page is crafted to look like the start of another WARC record.
PAGES = [
    (1, "http://a.example/1", "<p>é😀</p>"),
    (7, "http://a.example/7", "<p>é😀</p>"),
    (
        2,
        "http://b.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (3, None, None),
    (4, "", ""),
    (None, "http://a.example/0", "<p>é😀</p>"),
    (None, "http://a.example/alone", "alone"),
    (5, "http://c.example/", "twice"),
    (5, "http://c.example/", "twice"),
    (6, "http://d.example/", random_text(0, 400_000)),
]
REVISITS = {"http://a.example/1": 7, "http://a.example/0": 7, None: 4}


def pages(spark, values):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", values)
    )


@pytest.mark.parametrize("plans", [{}, LARGE_SCALE_CONF])
def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path, plans):
    pages(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected = Counter()
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if url in REVISITS else "response"
        expected[page_id, len(payload), digest, record_type, REVISITS.get(url)] += 1
    with settings(spark, plans):
        assert row_multiset(queries.warc_round_trip(spark, str(tmp_path))) == expected


def test_packages_are_valid_zip_files_and_index_supports_record_lookup(spark, tmp_path):
    output_dir = tmp_path / "with space"
    packages_df = web_archive.write_packages(
        pages(spark, PAGES).coalesce(1),
        str(output_dir),
        queries.CAPTURED_AT,
        max_records=4,
    )
    assert sorted(row.records for row in packages_df.collect()) == [2, 4, 4]
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                content = package.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )

    (output_dir / "left by a lost task.wacz").write_bytes(b"PK")
    index = web_archive.read_index(web_archive.list_packages(spark, str(output_dir)))
    records_df = web_archive.read_records(index.filter("url = 'http://a.example/7'"))
    assert rows(records_df.select("page_id", "payload")) == [(7, "<p>é😀</p>".encode())]


def test_empty_input_returns_no_records(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.warc_round_trip(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_stdlib_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    lines = [b"line %d" % i for i in range(200_000)]
    output = io.BytesIO()
    with zipfile.ZipFile(output, "w") as package:
        package.writestr("stored é", b"\n".join(lines))
        package.writestr("deflated", b"\n".join(lines) + b"\n", zipfile.ZIP_DEFLATED)
        package.writestr("gzipped", gzip.compress(b"a\nb") + gzip.compress(b"c\n"))
        package.comment = b"PK\x05\x06" + bytes(30)
    assert (b"PK\x06\x06" in output.getvalue()) == zip64
    file = pa.BufferReader(output.getvalue())
    members = read_directory(file)
    assert list(read_lines(file, members["stored é"])) == lines
    assert list(read_lines(file, members["deflated"])) == lines
    assert list(read_lines(file, members["gzipped"], gzipped=True)) == [b"a", b"bc"]


def test_reads_third_party_package_with_uncompressed_records(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    entry = {
        "url": "u",
        "filename": "a.warc",
        "offset": "3",
        "length": str(len(record)),
    }
    path = str(tmp_path / "other.wacz")
    line = f"u 2020 {json.dumps(entry)}"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("indexes/index.cdx.gz", gzip.compress(line.encode()))
        package.writestr("archive/a.warc", b"..." + record)
    index = web_archive.read_index(create_df(spark, "package string", [(path,)]))
    records_df = web_archive.read_records(index).select(
        "record_type", "page_id", "payload"
    )
    assert rows(records_df) == [("resource", None, b"hi")]


def test_corrupt_input_raises_archive_error():
    # These bytes are corrupted on purpose.
    for data in (b"", b"PK\x05\x06", b"not a zip file at all, however long"):
        with pytest.raises(ArchiveError):
            read_directory(pa.BufferReader(data))
    header = f"WARC/1.1\r\nWARC-Payload-Digest: sha1:{'A' * 32}\r\nContent-Length: 2\r\n\r\n".encode()
    for record in (header + b"h", header + b"hi", b"HTTP/1.1 200 OK"):
        with pytest.raises(ArchiveError):
            warc.decode_record(record)
