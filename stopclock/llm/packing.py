"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each partition streams its documents through a fixed number of open windows (bins), which avoids shuffling the corpus.
Only windows still open at the end of a partition are shuffled. These are merged across partitions and repacked, level
by level, until a single task packs the remainder.
"""

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopclock.llm.arrays import split_batches
from stopclock.llm.frames import alias_passthrough_columns, settle
from stopclock.llm.tokenization import BatchEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_TEXT_BYTES, _BATCH_ROWS = 2 << 20, 1_000
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "doc_tokens"], pa.int64())
    | {
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_open": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A contiguous span of one document's token ids, encoded as little-endian uint32."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


class OpenWindows:
    """Holds at most `limit` partially filled sequences, sorted by free space in ascending order."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._room: list[int] = []
        self.windows: list[list[Piece]] = []

    def place(self, document: Piece) -> Iterator[list[Piece]]:
        """Pack a document and yield any sequences that are closed as a result."""
        for start in range(0, document.length, self._capacity):
            piece = document.part(start, start + self._capacity)
            if (
                piece.length < self._capacity
                and len(self._room) == self._limit
                and piece.length > self._room[-1]
            ):
                free_space = self._room.pop(0)
                fullest = self.windows.pop(0)
                if free_space > self._max_padding:
                    fullest.append(piece.part(0, free_space))
                    piece = piece.part(free_space, piece.length)
                yield fullest
            best_fit = bisect_left(self._room, piece.length)
            fits = best_fit < len(self._room)
            free_space, window = (
                (self._room.pop(best_fit), self.windows.pop(best_fit))
                if fits
                else (self._capacity, [])
            )
            window.append(piece)
            if free_space := free_space - piece.length:
                insert_index = bisect_left(self._room, free_space)
                self._room.insert(insert_index, free_space)
                self.windows.insert(insert_index, window)
            else:
                yield window


@dataclass(frozen=True)
class SequencePacker:
    """Tokenizes documents, appends `end_id` to each, and packs them into sequences of at most `capacity` tokens.

    Full-length sequences are split off a document first, and the remainder goes into the fullest of the
    `open_windows` windows that can hold it. If none can, the fullest window is emitted; if that would need more than
    `max_padding` padding tokens, it is first filled from the start of the remainder. When `max_padding` equals
    `capacity`, a document that fits in one sequence is never split.
    `tokenizer_file` defaults to `DEFAULT_TOKENIZER` under $TOKENIZER_DIR and only needs to exist on the driver.
    """

    tokenizer_file: str | None = None
    capacity: int = 1024
    open_windows: int = 64
    max_padding: int = 8
    end_id: int = 0
    merged_partitions: int = 256

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.merged_partitions < 2:
            raise ValueError(
                "Packing needs a capacity, an open window, and at least two partitions per merge."
            )

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece: `doc_id`, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

        Every token belongs to exactly one piece. A null or empty text produces only `end_id`. Each row is treated as a
        separate document, even if its id is null or duplicated, and other columns are ignored. Sequence ids are unique
        but not consecutive.
        """
        path = Path(
            self.tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer = docs.sparkSession.sparkContext.broadcast(
            path.read_text(encoding="utf-8")
        )
        texts = alias_passthrough_columns(docs, "doc_id", "text").select(
            col("doc_id").cast("long"), "text"
        )
        schema = from_arrow_schema(_PIECE_SCHEMA)
        task = _PackingTask(self.capacity, self.open_windows, self.max_padding)
        levels = [
            settle(
                texts.mapInArrow(
                    partial(task.pack_texts, tokenizer=tokenizer, end_id=self.end_id),
                    schema,
                )
            )
        ]
        partition = shiftright("sequence_id", 32).bitwiseAND(0xFFFFFF)
        while (
            max_partition := levels[-1]
            .where("is_open")
            .agg(F.max(partition))
            .first()[0]
        ) is not None:
            n_groups = max_partition // self.merged_partitions + 1
            group_id = (partition / self.merged_partitions).cast("int")
            task = replace(task, level=len(levels), is_last=n_groups == 1)
            open_pieces = (
                levels[-1].where("is_open").repartitionById(n_groups, group_id)
            )
            levels.append(settle(open_pieces.mapInArrow(task.merge_leftovers, schema)))
        return (
            reduce(DataFrame.unionByName, levels)
            .where("NOT is_open")
            .withColumn("length", expr(f"length(ids) div {ID_BYTES}"))
            .select(
                "doc_id",
                "start",
                "length",
                "ids",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        )

    def sequences(self, pieces: DataFrame) -> DataFrame:
        """Return one row per sequence, with its pieces' `doc_ids` and `offsets`, its `length` and its token `ids`.

        `ids` is padded to `capacity` with `end_id`, unless the length is a power of two.
        """
        padded_len = when(bit_count("length") == 1, col("length")).otherwise(
            self.capacity
        )
        unpadded = aggregate(
            "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
        )
        ids = rpad(
            unpadded,
            (padded_len * ID_BYTES).cast("int"),
            lit(self.end_id.to_bytes(ID_BYTES, "little")),
        )
        sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        return (
            pieces.groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
            .withColumn("ids", ids)
            .selectExpr(
                "sequence_id",
                "pieces.doc_id AS doc_ids",
                "pieces.offset AS offsets",
                "length",
                "ids",
            )
        )


@dataclass(frozen=True)
class _PackingTask:
    """Packs one partition at a given merge `level`. Sequence ids encode the level, partition id and a counter."""

    capacity: int
    open_windows: int
    max_padding: int
    level: int = 0
    is_last: bool = False

    def pack_texts(
        self, batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
    ) -> Iterator[pa.RecordBatch]:
        yield from self._pack(
            _tokenize_documents(batches, BatchEncoder(tokenizer.value), end_id)
        )
        pa.default_memory_pool().release_unused()

    def merge_leftovers(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pieces = [
            Piece(**row)
            for batch in batches
            for row in batch.select(Piece._fields).to_pylist()
        ]
        return self._pack(
            sorted(
                pieces,
                key=lambda piece: (
                    -piece.length,
                    piece.ids,
                    piece.doc_id or 0,
                    piece.start,
                ),
            )
        )

    def _windows(self, pieces: Iterable[Piece]) -> Iterator[tuple[list[Piece], bool]]:
        """Yield `(window, is_open)` pairs. The final task compacts its remaining open windows and closes them."""
        packer = OpenWindows(self.capacity, self.open_windows, self.max_padding)
        yield from (
            (window, False) for piece in pieces for window in packer.place(piece)
        )
        if self.is_last:
            pending, packer = packer.windows, OpenWindows(
                self.capacity, 1, self.max_padding
            )
            yield from (
                (window, False)
                for source in pending
                for piece in source
                for window in packer.place(piece)
            )
        yield from ((window, not self.is_last) for window in packer.windows)

    def _pack(self, pieces: Iterable[Piece]) -> Iterator[pa.RecordBatch]:
        def generate_rows() -> Iterator[tuple]:
            first_id = self.level << 56 | TaskContext.get().partitionId() << 32
            for sequence_id, (window, is_open) in enumerate(
                self._windows(pieces), first_id
            ):
                offset = 0
                for piece in window:
                    yield *piece, sequence_id, offset, is_open
                    offset += piece.length

        rows = generate_rows()
        while batch := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=_PIECE_SCHEMA)


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encoder: BatchEncoder, end_id: int
) -> Iterator[Piece]:
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in split_batches(batches, _TEXT_BYTES):
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(
                doc_id,
                0,
                len(token_ids) + 1,
                token_ids.astype("<u4", copy=False).tobytes() + eos_bytes,
            )
        # Arrow's allocator otherwise retains freed memory, which counts against the executor even after the task ends.
        pa.default_memory_pool().release_unused()
