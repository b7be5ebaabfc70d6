import random
import re
from collections import Counter

import pytest

from stopclock.llm.decontamination import build_index, find_contamination
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(documents, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - 9, min(len(terms), 1))):
            item_ids_by_ngram.setdefault(tuple(terms[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in documents:
        words = extract_terms(text)
        hit_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_item_ids.update(item_ids - {None})
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(map(str, matched_item_ids))
        ), bool(hit_positions)


@pytest.mark.parametrize("options", [{}, {"lists": 3, "broadcast_words": 0}])
def test_contamination_matches_brute_force(spark, options):
    rng = random.Random(6)
    items = [
        (item_id, generate_text(item_id, rng.randint(8, 25)))
        for item_id in (1, 2, 9, 10, 100)
    ]
    documents = make_edge_case_documents() + [
        (1, "la " * 40),
        (2, generate_text(50, 12)),
        (3, "É école"),
    ]
    for doc_id in range(10, 50):
        excerpts = [
            text.split()[rng.randint(0, 3) :][: rng.randint(8, 20)]
            for _, text in rng.sample(items, 2)
        ]
        documents.append(
            (
                doc_id,
                f"{generate_text(doc_id, 5)} {', '.join(excerpts[0]).title()}_{'-'.join(excerpts[1])}",
            )
        )
    items += [
        (1, "One!"),
        (3, None),
        (4, "?!"),
        (5, "la " * 12),
        (None, generate_text(50, 11)),
        (6, "é"),
        items[1],
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, documents))
    benchmark_df = with_conflicting_columns(create_benchmark_df(spark, items))
    result_df = find_contamination(docs_df, benchmark_df, **options)
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force_contamination(documents, items))


def test_prebuilt_index_supports_proximity_search(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b c d"), (2, "z a x b c y d"), (3, "a x x b x c d"), (4, "a c b d")],
    )
    benchmark_df = create_benchmark_df(spark, [(7, "a b c d")])
    index_df = build_index(docs_df)
    assert index_df.count() == 22

    def find_match_positions(slop):
        rows = find_contamination(
            docs_df, benchmark_df, slop=slop, index=index_df
        ).collect()
        return {
            row.doc_id: [match.positions for match in row.matches]
            for row in rows
            if row.contaminated
        }

    assert find_match_positions(1) == {1: [[0, 1, 2, 3]]}
    assert find_match_positions(2) == {1: [[0, 1, 2, 3]], 2: [[1, 3, 4, 6]]}


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    (row,) = find_contamination(
        create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (1, 0, [], False)
