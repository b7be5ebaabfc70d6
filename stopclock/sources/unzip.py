"""Decompress zip archives into blocks of complete CSV records. The transit jobs run no other Python on executors."""

import codecs
import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO

import pyarrow as pa

# The GTFS timetable files to load from each archive.
MEMBERS = (
    "stops.txt",
    "routes.txt",
    "trips.txt",
    "stop_times.txt",
    "calendar.txt",
    "calendar_dates.txt",
)

# These patterns behave the same in Python and Java. A record consists of unquoted text, mid-field quotes
# (treated as literals) and quoted fields, which may contain line breaks.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_RECORD_TOKEN = rf'[^"\r\n]++|\r(?!\n)|(?<=[^,\n])"|{_QUOTED_FIELD}'
RECORD_PATTERN = rf'(?:{_RECORD_TOKEN}|")++'
FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD})?+[^,]*+)"
_COMPLETE_RECORDS_RE = re.compile(rf"(?:(?:{_RECORD_TOKEN})*+\r?\n)*+".encode())

_BATCH_BYTES, _HELD_BYTES = 4 << 20, 32 << 20
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack_batches(
    batches: Iterator[pa.RecordBatch],
    members: Sequence[str],
    block_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Expand each row's `zip_bytes` into one status row per archive member and one row per text block."""
    for batch in batches:
        rows, buffered_size = [], 0
        for archive_row in batch.to_pylist():
            for member_row in _extract_members(
                archive_row.pop("zip_bytes"), members, block_bytes
            ):
                rows.append(archive_row | member_row)
                buffered_size += len(member_row.get("text", ""))
                if buffered_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _extract_members(
    content: bytes | None, members: Sequence[str], block_bytes: int
) -> Iterator[dict]:
    archive, member_cache = _open_verified_archive(content)
    for member in members:
        if archive is None or member not in archive.namelist():
            yield {"member": member, "status": "absent" if archive else "unreadable"}
            continue
        status_row = {"member": member, "status": "loaded", "header": []}
        with (
            io.BytesIO(member_cache[member])
            if member in member_cache
            else archive.open(member)
        ) as stream:
            for text in _read_text_blocks(stream, block_bytes):
                if not status_row["header"] and (
                    header_match := re.search(RECORD_PATTERN, text)
                ):
                    status_row["header"] = _parse_header(header_match[0])
                    text = text[header_match.end() :]
                yield status_row | {"text": text}
        yield status_row


def _parse_header(header: str) -> list[str]:
    fields = re.findall(FIELD_AFTER_COMMA_PATTERN, f",{header}")
    return [
        field[1:-1].replace('""', '"') if re.fullmatch(_QUOTED_FIELD, field) else field
        for field in fields
    ]


def _open_verified_archive(
    content: bytes | None,
) -> tuple[zipfile.ZipFile | None, dict[str, bytes]]:
    """Open the archive and verify the checksums of all timetable members, to prevent partial loads.

    Return the archive (None if unreadable) and a cache of its small members, to avoid decompressing them twice.
    """
    member_cache = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for member in set(MEMBERS).intersection(archive.namelist()):
            with archive.open(member) as stream:
                member_cache[member] = stream.read(_HELD_BYTES)
                while stream.read(_BATCH_BYTES):
                    member_cache.pop(member, None)
    except _CORRUPT_ARCHIVE_ERRORS:
        return None, {}
    return archive, member_cache


def _read_text_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[str]:
    """Yield decoded text blocks, splitting only at line endings outside quoted fields."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while chunk := stream.read(max(block_bytes, len(buffer))):
        buffer += chunk
        if end := _COMPLETE_RECORDS_RE.match(buffer).end():
            yield buffer[:end].decode(errors="replace")
            buffer = buffer[end:]
    if buffer:
        yield buffer.decode(errors="replace")
