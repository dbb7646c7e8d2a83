"""Locate the members of a ZIP file using range reads, following the ZIP specification (APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """The signature of a fixed-size record and the struct format of the fields used here."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ArchiveError(
                f"expected a ZIP structure that begins with {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.unpack(file.read_at(self.size, offset))


_END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<10xH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is malformed or unsupported."""


class Member(NamedTuple):
    """A member's compression method and byte range within the ZIP file."""

    method: int
    start: int
    size: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Read the central directory and local headers, and return all members keyed by name."""
    size, start = _locate_directory(file)
    directory = file.read_at(size, start)
    members = {}
    offset = 0
    while offset < size:
        method, compressed_size, file_size, *lengths, header_offset = (
            _DIRECTORY_ENTRY.unpack(directory, offset)
        )
        name_offset = offset + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + lengths[0]
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset], extra
        )
        header_size = _LOCAL_HEADER.size + sum(_LOCAL_HEADER.read(file, header_offset))
        name = directory[name_offset:extra_offset].decode(errors="replace")
        members[name] = Member(method, header_offset + header_size, compressed_size)
        offset = name_offset + sum(lengths)
    return members


def read_lines(
    file: pa.NativeFile, member: Member, gzipped: bool = False
) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, which may hold concatenated gzip streams."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"compression method {member.method} is not supported")
    end = member.start + member.size
    offsets = range(member.start, end, _READ_BYTES)
    blocks = (
        file.read_at(min(_READ_BYTES, end - offset), offset) for offset in offsets
    )
    if member.method == DEFLATED:
        blocks = _inflate(blocks, -zlib.MAX_WBITS)
    if gzipped:
        blocks = _inflate(blocks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and start offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_DIRECTORY.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    offset = tail.rfind(
        _END_OF_DIRECTORY.signature,
        0,
        max(0, tail_size - _END_OF_DIRECTORY.size + len(_END_OF_DIRECTORY.signature)),
    )
    while (
        offset >= 0
        and offset + _END_OF_DIRECTORY.size + _END_OF_DIRECTORY.unpack(tail, offset)[2]
        != tail_size
    ):
        offset = tail.rfind(_END_OF_DIRECTORY.signature, 0, offset)
    if offset < 0:
        raise ArchiveError("the file does not end in a ZIP directory")
    locator_offset = offset - _ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_LOCATOR.signature, locator_offset
    ):
        return _ZIP64_END_OF_DIRECTORY.read(
            file, *_ZIP64_LOCATOR.unpack(tail, locator_offset)
        )
    return _END_OF_DIRECTORY.unpack(tail, offset)[:2]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _inflate(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
