import random
from collections import Counter

import numpy as np
import pytest

from stopclock.llm.fm_index import NO_LABEL, FMIndex, WaveletTree
from stopclock.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_intervals,
)
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_dedup(documents, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in documents if doc_id is not None
    ):
        for ngram in extract_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    expected = Counter()
    for doc_id, text in documents:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), kept_text] += 1
    return expected


@pytest.mark.parametrize("size", [1, 63, 64, 200])
def test_wavelet_tree_rank_matches_prefix_counts(size):
    symbols = np.random.default_rng(size).integers(0, 11, size)
    tree = WaveletTree(symbols, 11)
    for symbol in range(11):
        ranks = tree.rank(np.full(size + 1, symbol), np.arange(size + 1))
        assert ranks.tolist() == [0, *np.cumsum(symbols == symbol)]


@pytest.mark.parametrize("depth", [1, 2, 5, 8, 13])
def test_matching_statistics_match_brute_force(depth):
    rng = random.Random(depth)
    indexed_passages = [
        bytes(rng.choices([1, 2, 4], k=rng.randint(0, 25))) for _ in range(30)
    ]
    query_passages = indexed_passages[:10] + [
        bytes(rng.choices([1, 1, 2, 2, 3, 4, 4, 9], k=20)) for _ in range(20)
    ]
    label_limits = [rng.randint(0, 31) for _ in query_passages]

    def concat_passages(passages):
        return np.array(list(b"\0".join(passages) + b"\0"))

    index = FMIndex(
        concat_passages(indexed_passages),
        np.repeat(np.arange(30), [len(text) + 1 for text in indexed_passages]),
        depth,
    )
    expected = []
    for text, limit in zip(query_passages, label_limits):
        for start in range(len(text) + 1):
            matches = [
                (length, -label)
                for length in range(1, min(depth, len(text) - start) + 1)
                for label, passage in enumerate(indexed_passages[:limit])
                if text[start : start + length] in passage
            ]
            length, label = max(matches, default=(0, -NO_LABEL))
            expected.append((length, -label))
    assert (
        list(
            zip(
                *index.matching_statistics(
                    concat_passages(query_passages), np.array(label_limits)
                )
            )
        )
        == expected
    )


def test_removes_13_word_duplicates_and_keeps_12_word_duplicates(spark):
    shared_text = generate_text(1, 13)
    documents = [
        (5, f"x {shared_text}"),
        (7, "a b\n" + shared_text.replace(" ", " \t") + " c"),
        (9, shared_text.rpartition(" ")[0]),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            create_documents_df(spark, documents)
        ).collect()
    }
    assert [rows_by_id[doc_id].n_removed for doc_id in (5, 7, 9)] == [0, 13, 0]
    assert (rows_by_id[7].kept_text, rows_by_id[7].removed_spans) == (
        "a b c",
        [(2, 15)],
    )
    assert collect_multiset(
        find_repeated_intervals(create_documents_df(spark, documents)),
        "doc_id",
        "start",
        "end",
        "source_id",
    ) == {(7, 2, 15, 5): 1}


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (13, {}),
        (13, {"shard_passages": 150, "anchor_passages": 3}),
        (3, {"anchor_passages": 9}),
    ],
)
def test_dedup_matches_brute_force(spark, window, sharding):
    rng = random.Random(3)
    shared_words = split_words(generate_text(0, 70))
    documents = make_edge_case_documents()
    for doc_id in rng.sample(range(200), 60):
        start = rng.randrange(50)
        shared_text = " ".join(shared_words[start : start + rng.randint(5, 40)])
        low_entropy_text = " ".join(rng.choices("ab", k=rng.randint(0, 90)))
        documents.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1, 9)} {shared_text}\n{low_entropy_text} {'la ' * rng.randint(0, 80)}",
            )
        )
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, documents)),
        window,
        **sharding,
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == brute_force_dedup(
        documents, window
    )
    assert result_df.columns.count("twice") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
