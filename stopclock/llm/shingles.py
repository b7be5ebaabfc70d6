"""Build shingle sets for distinct texts, and prefix-filter join keys for finding similar sets."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from stopclock.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    lookup_sorted,
    offsets_to_segment_ids,
    mark_run_starts,
    text_slices,
)

# Bytes of text that a task counts shingles for at a time. Each bucket receives about one chunk's worth of shingles.
CHUNK_BYTES = 4 << 20

_COUNT_SCHEMA = "chunk long, bucket long, prints array<int>, counts array<int>"
_SET_SCHEMA = (
    "set_id long, size long, centrality double, shingles array<long>, keys array<long>"
)
_MAX_COUNT = np.iinfo(np.int32).max


def build_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `size`-word shingles, after ASCII lower-casing.

    A text with fewer than `size` words has one shingle, and a text with no words has none.
    """
    shingle_sets = []
    for text_slice in text_slices(texts):
        words = Words.of(pc.ascii_lower(texts[text_slice]))
        ngram_hashes = words.gram_hashes(size)
        for start, n_words in zip(words.bounds.tolist(), words.counts.tolist()):
            shingles = np.sort(
                ngram_hashes[start : start + max(n_words - size + 1, min(n_words, 1))]
            )
            shingle_sets.append(shingles[mark_run_starts(shingles)])
    return shingle_sets


def build_keyed_sets(
    texts: DataFrame, size: int, threshold: Fraction, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Compute the shingle set `size` and similarity join columns for each text (`set_id`, `text`, `n_bytes`).

    Uses prefix filtering: with shingles sorted by ascending frequency, two sets that meet the threshold must share one
    of the first `size - ceil(threshold * size) + 1` shingles of each (Chaudhuri, Ganti and Kaushik, 2006). `keys` is
    derived from that prefix, excluding shingles unique to the text. Most sets therefore have no keys and cannot match,
    so their `shingles` is null. `centrality` is the mean shingle frequency, which is highest for the original in a
    group of near-duplicates.

    Frequencies are computed over all texts. Each chunk of consecutive set ids pre-aggregates its shingle counts,
    shuffles them to buckets as 32-bit fingerprints, and is then cogrouped with the global totals. A shingle costs one
    entry per chunk regardless of its frequency. Fingerprint collisions change the ordering, but do so consistently for
    all sets, so no pair is missed.
    """
    n_rows, total_bytes = texts.agg(
        count("*"), coalesce(F.sum("n_bytes"), lit(0))
    ).first()
    buckets = total_bytes // chunk_bytes + 1
    chunks = texts.selectExpr(
        f"set_id div {n_rows // buckets + 1} AS chunk", "set_id", "text"
    )
    global_counts = (
        chunks.mapInArrow(
            partial(_count_batches, size=size, buckets=buckets), _COUNT_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_sum_repeated_fingerprints, _COUNT_SCHEMA)
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(global_counts.groupBy("chunk"))
        .applyInArrow(
            lambda chunk, counts: _build_chunk_keys(
                chunk, counts, size, buckets, threshold
            ),
            _SET_SCHEMA,
        )
    )


def _encode_fingerprints(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each shingle's bucket id into the upper 32 bits of an integer and its fingerprint into the lower 32."""
    return ((shingles >> 32) % buckets << 32) | (shingles & 0xFFFFFFFF)


def _count_batches(
    batches: Iterator[pa.RecordBatch], size: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = batch["chunk"].to_numpy()
        for chunk_id in np.unique(chunk_ids):
            shingles = np.concatenate(
                build_shingle_sets(batch["text"].filter(chunk_ids == chunk_id), size)
            )
            packed_keys, counts = np.unique(
                _encode_fingerprints(shingles, buckets), return_counts=True
            )
            bucket_starts = np.flatnonzero(mark_run_starts(packed_keys >> 32))
            offsets = np.append(bucket_starts, len(packed_keys))
            yield pa.record_batch(
                {
                    "chunk": np.full(len(bucket_starts), chunk_id),
                    "bucket": packed_keys[bucket_starts] >> 32,
                    "prints": to_list_array(offsets, packed_keys.astype(np.int32)),
                    "counts": to_list_array(offsets, counts.astype(np.int32)),
                }
            )


def _sum_repeated_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return the global counts of each chunk's fingerprints, keeping only those that occur more than once."""
    fingerprint_lists = bucket["prints"].combine_chunks()
    fingerprints = fingerprint_lists.flatten().to_numpy()
    _, group_ids = np.unique(fingerprints, return_inverse=True)
    global_counts = np.bincount(
        group_ids, bucket["counts"].combine_chunks().flatten().to_numpy()
    )[group_ids]
    repeated_indices = np.flatnonzero(global_counts > 1)
    offsets = np.searchsorted(
        repeated_indices, sizes_to_offsets(fingerprint_lists.value_lengths().to_numpy())
    )
    columns = {
        "chunk": bucket["chunk"],
        "bucket": bucket["bucket"],
        "prints": to_list_array(offsets, fingerprints[repeated_indices]),
        "counts": to_list_array(
            offsets,
            np.minimum(global_counts[repeated_indices], _MAX_COUNT).astype(np.int32),
        ),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _lookup_frequencies(
    shingles: np.ndarray, global_counts: pa.Table, buckets: int
) -> np.ndarray:
    fingerprints = global_counts["prints"].combine_chunks()
    row_indices = offsets_to_segment_ids(
        sizes_to_offsets(fingerprints.value_lengths().to_numpy())
    )
    packed_keys = (
        global_counts["bucket"].to_numpy()[row_indices] << 32
    ) | fingerprints.flatten().to_numpy().view(np.uint32)
    order = np.argsort(packed_keys)
    found, positions = lookup_sorted(
        packed_keys[order], _encode_fingerprints(shingles, buckets)
    )
    frequencies = np.ones(len(shingles), np.int32)
    frequencies[found] = (
        global_counts["counts"].combine_chunks().flatten().to_numpy()[order[positions]]
    )
    return frequencies


def _build_chunk_keys(
    chunk: pa.Table,
    global_counts: pa.Table,
    size: int,
    buckets: int,
    threshold: Fraction,
) -> pa.Table:
    shingle_sets = build_shingle_sets(chunk["text"].combine_chunks(), size)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    frequencies = np.split(
        _lookup_frequencies(np.concatenate(shingle_sets), global_counts, buckets),
        np.cumsum(sizes[:-1]),
    )
    prefix_keys = [
        _select_prefix_keys(shingles, counts, threshold)
        for shingles, counts in zip(shingle_sets, frequencies)
    ]
    list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "set_id": chunk["set_id"],
            "size": sizes,
            "centrality": [
                counts.mean() if len(keys) else 0.0
                for counts, keys in zip(frequencies, prefix_keys)
            ],
            "shingles": pa.array(
                [
                    shingles if len(keys) else None
                    for shingles, keys in zip(shingle_sets, prefix_keys)
                ],
                list_type,
            ),
            "keys": pa.array(prefix_keys, list_type),
        }
    )


def _select_prefix_keys(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return join keys for the rarest shared shingles, one per log2 size bucket an equal or smaller match can have."""
    min_overlap = ceil(threshold * len(shingles))
    prefix_length = len(shingles) - min_overlap + 1
    n_singletons = np.count_nonzero(frequencies == 1)
    if n_singletons >= prefix_length:
        return shingles[:0]
    shared_prefix = shingles[
        np.argsort(frequencies, kind="stable")[n_singletons:prefix_length]
    ]
    return np.concatenate(
        [
            shared_prefix ^ size_bucket
            for size_bucket in range(
                min_overlap.bit_length(), len(shingles).bit_length() + 1
            )
        ]
    )
