"""Encode and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"
# An uncompressed record's header may extend this many bytes past the end of its split.
MAX_HEADER_BYTES = 1 << 20

_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_BYTES = 8 << 10
_HEADER = re.compile(
    rb"WARC/1\.[01]\r\n(?=((?:[^\r\n:]++:[^\r\n]*+\r\n|[ \t][^\r\n]*+\r\n)++)\r\n)"
)
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path or URI to a filesystem and the path within it."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def encode_record(fields: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a complete WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, BLANK_LINE, block, BLANK_LINE])
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS) if compress else record


class ArchiveSplit:
    """A byte range of an open archive. Records that start in the range are read in full, even past its end."""

    def __init__(self, file: pa.NativeFile, start: int, length: int):
        self._file = file
        self._start = start
        self._length = length
        self._size = file.size()
        self._compressed = bool(_GZIP_MAGIC.match(file.read_at(3, 0)))
        self._data = file.read_at(
            min(length + MAX_HEADER_BYTES, self._size - start), start
        )

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each well-formed record, including any embedded in another record."""
        for match in (_GZIP_MAGIC if self._compressed else _HEADER).finditer(
            self._data
        ):
            if match.start() >= self._length:
                return
            offset = self._start + match.start()
            if end := (
                self._member_end(offset)
                if self._compressed
                else self._record_end(match)
            ):
                yield offset, end

    def record(self, offset: int, end: int) -> tuple[dict[str, str], bytes] | None:
        """Parse a candidate into its header fields, keyed by lowercase name, and its content block.

        Return None for a gzip member that does not contain exactly one record.
        """
        data = self._read(offset, end - offset)
        if self._compressed:
            data = zlib.decompress(data, _GZIP_WBITS)
        header = _HEADER.match(data)
        if not header or _declared_end(header) != len(data):
            return None
        lines = _LINE_CONTINUATION.sub(" ", header[1].decode(errors="replace")).split(
            "\r\n"
        )[:-1]
        fields = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        return fields, data[header.end(1) + 2 : -len(BLANK_LINE)]

    def _read(self, offset: int, length: int) -> bytes:
        buffer_offset = offset - self._start
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if buffer_offset + length <= len(self._data):
            return self._data[buffer_offset : buffer_offset + length]
        return self._file.read_at(length, offset)

    def _record_end(self, header: re.Match) -> int | None:
        end = _declared_end(header)
        is_terminated = (
            end
            and self._read(self._start + end - len(BLANK_LINE), len(BLANK_LINE))
            == BLANK_LINE
        )
        return self._start + end if is_terminated else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not (chunk := self._read(offset, _INFLATE_BYTES)):
                return None
            try:
                decompressor.decompress(chunk)
            except zlib.error:
                return None
            offset += len(chunk)
        return offset - len(decompressor.unused_data)


def _declared_end(header: re.Match) -> int | None:
    length_match = _CONTENT_LENGTH.search(header[1])
    return (
        header.end(1) + 2 + int(length_match[1]) + len(BLANK_LINE)
        if length_match
        else None
    )
