"""Words and hashes of many texts at once, as flat arrays inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text handled at a time. It bounds a task's working memory, apart from single texts that are longer.
SLICE_BYTES = 1 << 20

# A word, for regular expressions, and the bytes that it is made of.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive ranges of rows with about `max_bytes` of text each. There is always at least one."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = [
        0,
        *(
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes)) + 1
        ).tolist(),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(cuts, cuts[1:])]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut by the size of their `text` column."""
    for batch in batches:
        for part in text_slices(batch["text"], max_bytes):
            yield batch[part]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + size), end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each that differs from the one before in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def lookup_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur in the sorted array `known`, and the places there of those that do."""
    places = np.searchsorted(known, values)
    found = (
        known.take(places, mode="clip") == values
        if len(known)
        else np.zeros(len(values), bool)
    )
    return found, places[found]


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts end to end, and their bounds. A null has no bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between consecutive bounds, without copying them."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The finaliser of SplitMix64: a one-to-one scrambling of unsigned 64-bit numbers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, none of which may be empty. Spans are read eight bytes at a time."""
    eights = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )

    def part(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return splitmix64(
            (eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
            + left.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = part(starts, ends - starts)
    if len(long := np.flatnonzero(ends - starts > 8)):
        further = (ends[long] - starts[long] - 1) // 8
        at = np.repeat(starts[long], further) + 8 * concat_ranges(
            np.ones_like(further), further
        )
        hashes[long] += np.add.reduceat(
            part(at, np.repeat(ends[long], further) - at),
            sizes_to_offsets(further)[:-1],
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: np.ndarray = NON_WHITESPACE_MASK,
    ) -> "Words":
        data, text_bounds = to_utf8_buffers(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        edges = np.flatnonzero(np.diff(word_bytes[data], prepend=False))
        return cls(
            data, edges[::2], edges[1::2], np.searchsorted(edges[::2], text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def remaining(self) -> np.ndarray:
        """For each word, the words from it to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def strings(self) -> pa.Array:
        words_and_gaps = split_at_offsets(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).cast(
            pa.binary()
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def gram_hashes(self, size: int) -> np.ndarray:
        """For each word, a signed hash of the `size` words from it on, or of as many as its text has left."""
        hashes, remaining = self.hashes(), self.remaining
        grams = hashes.copy()
        for step in range(1, size):
            grams *= _HASH_MULTIPLIER
            grams[:-step] += hashes[step:] * (remaining[:-step] > step)
        return splitmix64(grams).view(np.int64)

    def joined(self, chosen: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Each run of the chosen words as one text, with single spaces."""
        return pc.binary_join(
            to_list_array(bounds, self.strings().take(chosen)), b" "
        ).view(pa.string())
