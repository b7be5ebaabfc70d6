"""Substring deduplication: remove passages that appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the data is sharded by content.
The anchor (minimizer) of a word window is the minimum hash of its 5-grams. Identical windows have the same anchor and
adjacent windows usually do, so a text splits into short passages, one per anchor, and each passage can only match
within its anchor's shard. Passages whose anchor occurs only once are filtered out and never sent to a shard. Hashes
are used only for partitioning; the index compares the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, when, xxhash64

from stopclock.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    lookup_sorted,
    offsets_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    split_batches,
)
from stopclock.llm.fm_index import FMIndex
from stopclock.llm.frames import (
    restore_passthrough_columns,
    row_key,
    alias_passthrough_columns,
    settle,
    text_udf,
)
from stopclock.sources.scratch import release

ANCHOR_WORDS = 5
# Maximum windows per passage, since repetitive text produces long runs with the same anchor.
PASSAGE_WINDOWS = 32

_REMOVAL_RESULT_TYPE = "struct<n_words: long, n_removed: long, kept_text: string, removed_spans: array<struct<start: long, end: long>>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, **shard_options: int
) -> DataFrame:
    """Remove every run of `window` consecutive words that also appears in a document with a smaller `doc_id`.

    Adds `n_words`, `n_removed`, `kept_text` (the remaining words, joined by single spaces) and `removed_spans`
    (zero-based word offsets, end exclusive). Words are compared without normalisation, and windows are matched on the
    original input.

    Nothing is removed from null, empty or short texts. Rows with the same id are processed independently and are not
    deduplicated against each other. Rows with a null id are excluded from matching.
    """
    input_df = alias_passthrough_columns(docs, "doc_id", "text")
    spans = (
        find_repeated_intervals(input_df, window, **shard_options)
        .groupBy("doc_id", "row_key")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    docs_with_spans = input_df.select("*", row_key()).join(
        settle(spans), ["doc_id", "row_key"], "left"
    )
    deduplicated_df = docs_with_spans.withColumn(
        "cut", text_udf(_remove_spans, _REMOVAL_RESULT_TYPE)("text", "spans")
    )
    return restore_passthrough_columns(
        deduplicated_df,
        docs,
        {
            name: f"cut.{name}"
            for name in ("n_words", "n_removed", "kept_text", "removed_spans")
        },
    )


def find_repeated_intervals(
    docs: DataFrame,
    window: int = 13,
    shard_passages: int = 20_000,
    anchor_passages: int = 2_000,
) -> DataFrame:
    """Return word intervals (`doc_id`, `row_key`, `start`, `end`) whose windows first occur in document `source_id`.

    Intervals are at least `window` words long and may overlap. Each shard indexes about `shard_passages` distinct
    passages. An anchor with more than `anchor_passages` passages is a hot key that would skew its shard, so its windows
    are partitioned individually by their own hash. Neither setting affects which words are covered.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text", row_key()
    )
    anchors = _find_shared_anchors(texts, window, anchor_passages)
    passages = settle(
        texts.join(anchors, "row_key").mapInArrow(
            partial(_passage_batches, window=window),
            "route long, passage string, doc_id long, row_key long, position long",
        )
    )
    distinct_passages = settle(
        passages.groupBy("route", "passage").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
    )
    n_shards = distinct_passages.count() // shard_passages + 1
    passage_key = {"passage_key": xxhash64("passage")}
    matches = settle(
        distinct_passages.withColumns(
            passage_key | {"shard": pmod(xxhash64("route"), lit(n_shards))}
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, window),
            "route long, passage_key long, start long, end long, source_id long",
        )
    )
    release(anchors, distinct_passages)
    return (
        passages.withColumns(passage_key)
        .join(matches, ["route", "passage_key"])
        .where("source_id < doc_id")
        .selectExpr(
            "doc_id",
            "row_key",
            "position + start AS start",
            "position + end AS end",
            "source_id",
        )
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, anchor_passages: int
) -> DataFrame:
    """Return the non-unique anchors of each `row_key`, split into hot keys (`crowded`) and the rest (`shared`)."""
    anchors = texts.select("row_key", "text").mapInArrow(
        partial(_anchor_batches, window=window), "anchor long, row_key long"
    )
    repeated_anchors = settle(
        anchors.groupBy("anchor")
        .count()
        .where("count > 1")
        .select("anchor", (col("count") > anchor_passages).alias("is_crowded"))
    )
    return settle(
        anchors.join(repeated_anchors, "anchor")
        .groupBy("row_key")
        .agg(
            collect_set(when(~col("is_crowded"), col("anchor"))).alias("shared"),
            collect_set(when(col("is_crowded"), col("anchor"))).alias("crowded"),
        )
    )


def _compute_window_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, starting word offset and anchor of every window."""
    ngram_size = min(ANCHOR_WORDS, window)
    ngram_hashes = words.gram_hashes(ngram_size)
    anchors = ngram_hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(anchors[:-shift], ngram_hashes[shift:], out=anchors[:-shift])
    window_starts = np.flatnonzero(words.remaining >= window)
    return (
        offsets_to_segment_ids(words.bounds)[window_starts],
        window_starts,
        anchors[window_starts],
    )


def _find_passage_starts(
    row_indices: np.ndarray, window_starts: np.ndarray, routing_keys: np.ndarray
) -> np.ndarray:
    """Return the first window index of each passage, a run of consecutive windows with one text and routing key."""
    window_indices = np.arange(len(window_starts))
    run_starts = np.maximum.accumulate(
        window_indices
        * mark_run_starts(row_indices, window_starts - window_indices, routing_keys)
    )
    return np.flatnonzero((window_indices - run_starts) % PASSAGE_WINDOWS == 0)


def _anchor_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, window_starts, anchors = _compute_window_anchors(
            Words.of(batch["text"]), window
        )
        passage_starts = _find_passage_starts(row_indices, window_starts, anchors)
        yield pa.record_batch(
            {
                "anchor": anchors[passage_starts],
                "row_key": batch["row_key"].take(row_indices[passage_starts]),
            }
        )


def _passage_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        row_indices, window_starts, routing_keys = _compute_window_anchors(
            words, window
        )
        is_shared, _ = lookup_sorted(np.sort(batch["shared"].flatten()), routing_keys)
        is_hot_key, _ = lookup_sorted(np.sort(batch["crowded"].flatten()), routing_keys)
        routing_keys[is_hot_key] = words.gram_hashes(window)[window_starts[is_hot_key]]
        row_indices, window_starts, routing_keys = (
            column[is_shared | is_hot_key]
            for column in (row_indices, window_starts, routing_keys)
        )
        passage_starts = _find_passage_starts(row_indices, window_starts, routing_keys)
        sizes = np.diff(passage_starts, append=len(window_starts)) + window - 1
        yield pa.record_batch(
            {
                "route": routing_keys[passage_starts],
                "passage": words.joined(
                    concat_ranges(window_starts[passage_starts], sizes),
                    sizes_to_offsets(sizes),
                ),
                "doc_id": batch["doc_id"].take(row_indices[passage_starts]),
                "row_key": batch["row_key"].take(row_indices[passage_starts]),
                "position": window_starts[passage_starts]
                - words.bounds[row_indices[passage_starts]],
            }
        )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Index each passage under its `first_id`, then query it for matches in documents before its `last_id`."""
    words = Words.of(shard["passage"])
    word_ids = np.insert(
        words.strings().dictionary_encode().indices.to_numpy() + 1, words.bounds[1:], 0
    )
    offsets = sizes_to_offsets(words.counts + 1)
    row_indices = offsets_to_segment_ids(offsets)
    doc_ids, doc_ranks = np.unique(shard["first_id"].to_numpy(), return_inverse=True)
    index = FMIndex(word_ids, doc_ranks[row_indices], window)
    match_lengths, source_ranks = index.matching_statistics(
        word_ids, before=np.searchsorted(doc_ids, shard["last_id"].to_numpy())
    )

    hits = np.flatnonzero(match_lengths >= window)
    run_starts = np.flatnonzero(
        mark_run_starts(hits - np.arange(len(hits)), source_ranks[hits])
    )
    passage_indices = row_indices[hits[run_starts]]
    starts = hits[run_starts] - offsets[passage_indices]
    return pa.table(
        {
            "route": shard["route"].take(passage_indices),
            "passage_key": shard["passage_key"].take(passage_indices),
            "start": starts,
            "end": starts + np.diff(run_starts, append=len(hits)) + window - 1,
            "source_id": doc_ids[source_ranks[hits[run_starts]]],
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    total_words = len(words.starts)
    row_indices = offsets_to_segment_ids(words.bounds)
    row_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(endpoints.to_numpy() + row_offsets, minlength=total_words + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_covered = np.cumsum(start_counts - end_counts)[:total_words] > 0
    kept_indices = np.flatnonzero(~is_covered)
    removed_indices = np.flatnonzero(is_covered)

    run_starts = np.flatnonzero(
        mark_run_starts(
            removed_indices - np.arange(len(removed_indices)),
            row_indices[removed_indices],
        )
    )
    starts = (
        removed_indices[run_starts]
        - words.bounds[row_indices[removed_indices[run_starts]]]
    )
    merged_spans = pa.record_batch(
        {
            "start": starts,
            "end": starts + np.diff(run_starts, append=len(removed_indices)),
        }
    )
    return pa.record_batch(
        {
            "n_words": words.counts,
            "n_removed": np.diff(np.searchsorted(removed_indices, words.bounds)),
            "kept_text": words.joined(
                kept_indices, np.searchsorted(kept_indices, words.bounds)
            ),
            "removed_spans": to_list_array(
                np.searchsorted(removed_indices[run_starts], words.bounds),
                merged_spans.to_struct_array(),
            ),
        }
    ).to_struct_array()
