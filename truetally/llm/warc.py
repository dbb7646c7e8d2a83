"""Encode and decode WARC 1.1 response and revisit records."""

import base64
import gzip
import hashlib
import re
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from truetally.llm.zip_directory import ArchiveError

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def target_uri(url: str | None) -> str:
    """Escape a URL for use in a header or index line, defaulting to `about:blank`."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def encode_base32(digest: bytes) -> str:
    """Encode a SHA-1 digest in Base32, as is conventional for web archives."""
    return base64.b32encode(digest).decode()


def encode_record(page: Mapping, captured_at: datetime) -> bytes:
    """Encode a page as a WARC record in its own gzip stream to allow random access."""
    digest = encode_base32(page["digest"])
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = (
        f"{http}Content-Length: {page['payload_bytes']}\r\n\r\n".encode()
        + page["payload"]
    )
    headers = {
        "WARC-Type": REVISIT if page["revisits"] else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["revisits"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["revisits"]["page_id"], digest),
            "WARC-Refers-To-Target-URI": target_uri(page["revisits"]["url"]),
            "WARC-Refers-To-Date": headers["WARC-Date"],
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=1, mtime=0)


def decode_record(stored: bytes) -> dict:
    """Parse an uncompressed or gzipped record. A response's payload must match its digest."""
    record = gzip.decompress(stored) if stored.startswith(_GZIP_MAGIC) else stored
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/") and length.isdecimal() and int(length) <= len(body)
    ):
        raise ArchiveError(
            "the index points at something that is not a whole WARC record"
        )

    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
    )
    digest = digest_match and digest_match[1]
    if headers.get("warc-type") != REVISIT:
        digest = encode_base32(hashlib.sha1(payload).digest())
        if digest_match and digest_match[1] != digest:
            raise ArchiveError(
                f"the payload of {headers.get('warc-record-id')} is damaged"
            )
    page_id_match = re.fullmatch("-?[0-9]{1,19}", headers.get("warc-page-id", ""))
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": page_id_match and int(page_id_match[0]),
        "url": headers.get("warc-target-uri"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
