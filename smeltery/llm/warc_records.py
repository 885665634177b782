"""Parse the WARC record at a given file offset. A record may be uncompressed or stored in its own gzip member."""

import io
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
# Pattern for the magic bytes at the start of a record, and its maximum match length.
MAGIC = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
MAGIC_BYTES = 10
_CONTENT_LENGTH_FIELD = "content-length"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16


@dataclass(frozen=True)
class Record:
    """A WARC record: header `fields` by lowercase name, the `block` range in `stream`, and the `successor` offset."""

    fields: dict[str, str]
    stream: BinaryIO
    block: range
    successor: int

    def payload(self) -> bytes:
        """Return the content block without any HTTP headers. Transfer and content encodings are not decoded."""
        self.stream.seek(self.block.start)
        block = self.stream.read(len(self.block))
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return block.partition(_BLANK_LINE)[2] if is_http else block


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def open_archive(path: str) -> BinaryIO:
    """Open a Spark-style `path` as a seekable stream, on any filesystem that PyArrow supports."""
    filesystem, fs_path = resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _READ_BYTES)


def read_record_at(stream: BinaryIO, offset: int, size: int) -> Record | None:
    """Read the record at `offset` in a stream of `size` bytes. Return None if no well-formed record starts there."""
    return _read_record_at(stream, offset, size, {})


def find_successor_offsets(
    stream: BinaryIO, offsets: Sequence[int], size: int
) -> list[tuple[int, int]]:
    """Return (offset, successor offset) for each of the ascending `offsets` that starts a well-formed record.

    One candidate's header may overlap those of many others. Scanning in reverse ensures each line is parsed only once.
    """
    header_cache = {}
    records = (
        (offset, _read_record_at(stream, offset, size, header_cache))
        for offset in reversed(offsets)
    )
    return [(offset, record.successor) for offset, record in records if record][::-1]


@dataclass(frozen=True)
class _Header:
    """A record's header `fields` and the offset just past the terminating blank line."""

    fields: dict[str, str]
    end: int


def _read_record_at(
    stream: BinaryIO, offset: int, size: int, header_cache: dict[int, _Header | None]
) -> Record | None:
    """Read a record, caching its header's Content-Length and end offset under the offset of its first field."""
    stream.seek(offset)
    prefix = stream.read(MAGIC_BYTES)
    if prefix.startswith(_GZIP_MAGIC):
        return _read_compressed_record_at(stream, offset)
    header = (
        _parse_header(stream, header_cache) if _VERSION_LINE.match(prefix) else None
    )
    length_field = (
        {_CONTENT_LENGTH_FIELD: header.fields[_CONTENT_LENGTH_FIELD]}
        if header and _CONTENT_LENGTH_FIELD in header.fields
        else {}
    )
    header_cache[offset + MAGIC_BYTES] = header and _Header(length_field, header.end)
    if not re.fullmatch("[0-9]{1,18}", length_field.get(_CONTENT_LENGTH_FIELD, "")):
        return None
    block = range(header.end, header.end + int(length_field[_CONTENT_LENGTH_FIELD]))
    stream.seek(min(block.stop, size))
    return (
        Record(header.fields, stream, block, stream.tell())
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _parse_header(
    stream: BinaryIO, header_cache: Mapping[int, _Header | None]
) -> _Header | None:
    """Parse header fields up to the next blank line or cached header. Return None if a line is malformed."""
    field_parts = {}
    current_parts = []
    offset = stream.tell()
    while offset not in header_cache and (raw_line := stream.readline()) != b"\r\n":
        line = raw_line.decode(errors="replace")
        offset = offset + len(raw_line)
        if line.startswith((" ", "\t")):
            current_parts.append(line.strip())
        elif ":" in line and line.endswith("\r\n"):
            name, value = line.split(":", 1)
            field_parts[name.lower()] = current_parts = [value.strip(" \t\r\n")]
        else:
            return None
    tail = header_cache.get(offset, _Header({}, offset + len(b"\r\n")))
    return tail and _Header(
        {name: " ".join(parts) for name, parts in field_parts.items()} | tail.fields,
        tail.end,
    )


def _read_compressed_record_at(stream: BinaryIO, offset: int) -> Record | None:
    """Read a gzip member containing exactly one record. Non-WARC data is rejected after its first few bytes."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    member = io.BytesIO()
    try:
        while not decompressor.eof and (
            data := decompressor.unconsumed_tail or stream.read(_READ_BYTES // 8)
        ):
            # Decompress only the version line until it has been validated; a max_length of 0 means unlimited.
            member.write(
                decompressor.decompress(data, max(MAGIC_BYTES - member.tell(), 0))
            )
            if member.tell() == MAGIC_BYTES and not _VERSION_LINE.match(
                member.getvalue()
            ):
                return None
    except zlib.error:
        return None
    record = read_record_at(member, 0, member.tell()) if decompressor.eof else None
    if record is None or member.getvalue()[record.successor :].strip():
        return None
    return replace(record, successor=stream.tell() - len(decompressor.unused_data))
