"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a payload. Tasks
therefore only report candidates, each with the offset of its successor. The real records are those on the successor
chain from the start of the file. Pointer jumping finds them, using arrays within a split and joins across splits.
"""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import UUID

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    conv,
    count,
    inline,
    isnull,
    length,
    lit,
    lpad,
    sha1,
    struct,
    substring,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.arrays import lookup_sorted
from stopclock.llm.frames import alias_passthrough_columns, settle
from stopclock.llm.warc_format import (
    BLANK_LINE,
    ArchiveSplit,
    encode_record,
    resolve_filesystem,
)

SPLIT_BYTES = 32 << 20

_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Maps output columns to the WARC header fields they are read from.
_HEADER_FIELDS_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_HEADER_FIELDS_BY_COLUMN, pa.string())
    | {"http_header": pa.binary(), "payload": pa.binary()}
)
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "split": pa.int64()}
    | dict.fromkeys(["offsets", "successors", "exits"], pa.list_(pa.int64()))
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) and one file per task. Return `path`, `records`, `bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: rows with the smallest `page_id` become
    response records and the rest become revisit records. Null IDs sort last, a null `html` becomes an empty payload,
    and a null `url` becomes `about:blank`. Duplicate rows each get a record, and empty input leaves an empty folder.
    The folder must be empty or new, and shared by all executors. Files are moved into place once complete, and a
    retried task overwrites its own file.
    """
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    if filesystem.get_file_info(FileSelector(path)):
        raise FileExistsError(f"{folder} is not empty.")
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = alias_passthrough_columns(pages, "page_id", "url", "html").select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    sort_key = struct(isnull("page_id").alias("nameless"), "page_id", "url")
    originals = settle(
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("n"))
        .where("n > 1")
    )
    records = hashed_pages.join(originals, "digest", "left").selectExpr(
        *hashed_pages.columns,
        "if(page_id <=> original.page_id, NULL, original) AS original",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_file, folder=folder.rstrip("/"), date=date, compress=compress
    )
    return settle(
        records.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a folder's `.warc` and `.warc.gz` files into records with `path`, `offset`, header fields and `payload`.

    Nothing is dropped silently: if a file's record chain breaks, a row with `record_type` "unreadable" covers the rest.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    splits = archives.where("length > 0").selectExpr(
        "path",
        "length AS size",
        f"explode(sequence(0, (length - 1) div {split_bytes})) AS split",
    )
    split_count, max_split_index, total_bytes = splits.selectExpr(
        "count(*)",
        "coalesce(max(split), 0)",
        "coalesce(sum(if(split = 0, size, 0)), 0)",
    ).first()
    num_partitions = max(
        min(split_count, spark.sparkContext.defaultParallelism),
        total_bytes // split_bytes,
        1,
    )
    candidates = settle(
        splits.repartition(num_partitions).mapInArrow(
            partial(_scan_splits, split_bytes=split_bytes),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
    )
    records = (
        candidates.join(
            _find_entry_offsets(candidates, max_split_index, split_bytes),
            ["path", "split"],
        )
        .repartition(num_partitions)
        .mapInArrow(
            partial(_read, split_bytes=split_bytes), from_arrow_schema(_RECORD_SCHEMA)
        )
    )
    return records.withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "captured_at": col("captured_at").try_cast("timestamp"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its computed `payload_bytes` and `payload_digest` (Base32 SHA-1).

    A revisit inherits both from the record it references, and gets that record's `page_id` as `refers_to`. All three
    are null if the referenced record is not in the input.
    """
    payload_stats = {
        "payload_bytes": length("payload").cast("long"),
        "sha1": sha1("payload"),
    }
    metadata = settle(records.withColumns(payload_stats).drop("payload", "http_header"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = metadata.where(~is_revisit)
    originals = non_revisits.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_stats
    ).distinct()
    revisits = (
        metadata.where(is_revisit)
        .drop(*payload_stats)
        .join(originals, "refers_to_record", "left")
    )
    resolved = non_revisits.unionByName(revisits, allowMissingColumns=True)
    return resolved.withColumn("payload_digest", _base32("sha1")).drop("sha1")


def _base32(sha1_col: str) -> Column:
    chunks = [
        lpad(conv(substring(sha1_col, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if not (first_page := next(pages, None)):
        return
    task_context, (filesystem, path) = TaskContext.get(), resolve_filesystem(folder)
    filename = f"part-{task_context.partitionId():06}.warc" + ".gz" * compress
    temp_path = f"{path}/_attempt-{task_context.taskAttemptId()}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(page, date, compress))
            record_count += 1
        file_size = stream.tell()
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "records": [record_count],
            "bytes": [file_size],
        }
    )


def _record_id(page: dict, digest: bytes) -> str:
    id_hash = hashlib.sha1(
        f"{page['page_id']} {page['url']}".encode() + digest
    ).digest()
    return f"<{UUID(bytes=id_hash[:16], version=5).urn}>"


def _escape_header_uri(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not original:
        return encode_record(fields, http_header + page["payload"], compress)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Target-URI": _escape_header_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, http_header, compress)


def _find_successor_indices(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor within the split, or its own index if there is none."""
    pointers = np.arange(len(offsets))
    has_successor, indices = lookup_sorted(offsets, successors)
    pointers[has_successor] = indices
    return pointers


def _scan_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate records, with the offsets at which their chains exit the split or break."""
    for split in _iter_rows(batches):
        filesystem, path = resolve_filesystem(split["path"])
        with filesystem.open_input_file(path) as file:
            candidates = list(
                ArchiveSplit(
                    file, split["split"] * split_bytes, split_bytes
                ).candidates()
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        pointers = _find_successor_indices(offsets, successors)
        for _ in range(len(pointers).bit_length()):
            pointers = pointers[pointers]
        chains = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[pointers],
        }
        yield pa.RecordBatch.from_pylist([split | chains], _CANDIDATE_SCHEMA)


def _find_entry_offsets(
    candidates: DataFrame, max_split_index: int, split_bytes: int
) -> DataFrame:
    """Find the `entry` offset where a file's record chain enters each split. Each iteration doubles the jump length."""
    entries = candidates.where("split = 0").select(
        "path", lit(0).cast("long").alias("offset")
    )
    jumps = (
        candidates.select(
            "path", "size", "split", inline(arrays_zip("offsets", "exits"))
        )
        .where(f"exits < size AND exits div {split_bytes} > split")
        .selectExpr("path", "offsets AS offset", "exits AS target")
    )
    possible_entries = jumps.selectExpr("path", "target AS offset").unionByName(entries)
    jumps = jumps.join(possible_entries, ["path", "offset"], "semi")
    for _ in range(max_split_index.bit_length()):
        jumps = settle(jumps)
        new_entries = entries.join(jumps, ["path", "offset"]).selectExpr(
            "path", "target AS offset"
        )
        entries = settle(entries.unionByName(new_entries))
        first_hops = jumps.selectExpr("path", "offset AS origin", "target AS offset")
        jumps = first_hops.join(jumps, ["path", "offset"]).selectExpr(
            "path", "origin AS offset", "target"
        )
    return entries.selectExpr(
        "path", f"offset div {split_bytes} AS split", "offset AS entry"
    )


def _read_verified_records(split: dict, split_bytes: int) -> Iterator[dict]:
    offsets = np.array(split["offsets"], np.int64)
    successors = np.array(split["successors"], np.int64)
    is_reachable = offsets == split["entry"]
    pointers = _find_successor_indices(offsets, successors)
    for _ in range(len(pointers).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]

    start = split["split"] * split_bytes
    end = split["entry"]
    filesystem, path = resolve_filesystem(split["path"])
    with filesystem.open_input_file(path) as file:
        reader = ArchiveSplit(file, start, split_bytes)
        for offset, end in zip(
            offsets[is_reachable].tolist(), successors[is_reachable].tolist()
        ):
            yield _record_to_row(split["path"], offset, end, reader.record(offset, end))
    if end < min(start + split_bytes, split["size"]):
        yield _record_to_row(split["path"], end, split["size"], None)


def _record_to_row(
    path: str, offset: int, end: int, record: tuple[dict[str, str], bytes] | None
) -> dict:
    row = {
        "path": path,
        "offset": offset,
        "length": end - offset,
        "record_type": "unreadable",
    }
    if record is None:
        return row
    fields, row["payload"] = record
    if fields.get("content-type", "").startswith("application/http"):
        row["http_header"], _, row["payload"] = row["payload"].partition(BLANK_LINE)
    return row | {
        column: fields.get(field) for column, field in _HEADER_FIELDS_BY_COLUMN.items()
    }


def _read(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in _iter_rows(batches):
        for row in _read_verified_records(split, split_bytes):
            rows.append(row)
            if (
                buffered_bytes := buffered_bytes
                + row["length"]
                + len(row.get("payload", b""))
            ) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
