"""Parse individual WARC records from a byte stream, uncompressed or one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from typing import BinaryIO, NamedTuple

# A record starts with either the version line or the header of a deflate-compressed gzip member.
MAGIC_BYTES = b"WARC/1.", b"\x1f\x8b\x08"

_VERSION_LINES = b"WARC/1.0\r\n", b"WARC/1.1\r\n"
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):([^\r\n]*)\r\n|[ \t]([^\r\n]*)\r\n")
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 8_192


class Record(NamedTuple):
    """Header fields by lower-case name, the block if requested, and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int


def read_record_at(
    source: BinaryIO, offset: int, file_size: int, include_block: bool
) -> Record | None:
    """Read the record at ``offset``, or return None if no well-formed record starts there."""
    source.seek(offset)
    is_gzipped = source.read(1) == MAGIC_BYTES[1][:1]
    source.seek(offset)
    stream = io.BufferedReader(_GzipMember(source)) if is_gzipped else source
    try:
        fields = _read_fields(stream)
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            return None
        remaining_bytes, chunks = int(fields["content-length"]), []
        if not is_gzipped and source.tell() + remaining_bytes > file_size:
            return None
        if not is_gzipped and not include_block:
            source.seek(remaining_bytes, io.SEEK_CUR)
        else:
            while chunk := stream.read(min(remaining_bytes, 1 << 20)):
                remaining_bytes -= len(chunk)
                if include_block:
                    chunks.append(chunk)
        if (
            stream.read(len(_RECORD_END)) != _RECORD_END
            or is_gzipped
            and stream.read(1)
        ):
            return None
    except zlib.error:
        return None
    return Record(fields, b"".join(chunks) if include_block else None, source.tell())


def extract_payload(record: Record) -> bytes:
    """Return a record's content block with any HTTP header removed."""
    if record.fields.get("content-type", "").lower().startswith("application/http"):
        return record.block.partition(b"\r\n\r\n")[2]
    return record.block


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse the header fields, returning an empty dict if the header is malformed."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return {}
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        match = _FIELD_PATTERN.fullmatch(line)
        if match and match[1]:
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif match and name:
            fields[name] += " " + match[3].strip().decode(errors="replace")
        else:
            return {}
    return fields


class _GzipMember(io.RawIOBase):
    """A stream that decompresses one gzip member. At EOF the source is positioned just past it."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _CHUNK_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise zlib.error("the member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
