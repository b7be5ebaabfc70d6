import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from stopclock.llm import voronoi
from stopclock.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles_of(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_similar_pairs(sets, threshold):
    return {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left
        and (overlap := len(left & right))
        >= threshold * (len(left) + len(right) - overlap)
    }


def find_components(size, edges):
    components = [{node} for node in range(size)]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def generate_near_duplicate_documents():
    """Generate clusters where each text is an edit of an earlier one, producing transitive matches and near misses."""
    rng = random.Random(4)
    texts = []
    for cluster_id, size in enumerate([70, 25, 8, 2, 2, 1]):
        variants = [
            split_words(
                f"{generate_text(0, 40)} {generate_text(cluster_id + 1, 20 + 15 * cluster_id)}"
            )
        ]
        while len(variants) < size:
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice("pqr")
            variants.append(words[: len(words) - rng.randint(0, 2)])
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(500), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 10), Fraction(3, 5), Fraction(4, 5), Fraction(1)]
)
@pytest.mark.parametrize("seed", range(3))
def test_join_region_finds_all_similar_pairs(threshold, seed):
    rng = random.Random(seed)
    sets = [
        set(range(start := rng.randrange(150), start + rng.randint(20, 30)))
        for _ in range(300)
    ]
    arrays = [np.array(sorted(values)) for values in sets]
    false_mask = np.zeros(len(sets), bool)
    expected = find_similar_pairs(sets, threshold)

    def find_edges(all_edges):
        edges = voronoi.join_region(
            arrays, false_mask, false_mask, threshold, all_edges
        )
        return {tuple(sorted(edge[:2])) for edge in edges}

    assert find_edges(all_edges=True) == expected
    assert (spanning_edges := find_edges(all_edges=False)) <= expected
    assert find_components(len(sets), spanning_edges) == find_components(
        len(sets), expected
    )


@pytest.mark.parametrize("task_shingles", [500_000, 4_000])
def test_groups_match_brute_force(spark, task_shingles):
    documents = generate_near_duplicate_documents() + make_edge_case_documents()
    shingle_sets = [shingles_of(text) for _, text in documents]
    components = find_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, Fraction(4, 5))
    )
    expected = Counter(
        (
            doc_id,
            len(shingles),
            min({documents[node][0] for node in component} - {None}, default=None),
        )
        for (doc_id, _), shingles, component in zip(documents, shingle_sets, components)
    )
    groups_df = JaccardJoin(task_shingles=task_shingles).groups(
        with_conflicting_columns(create_documents_df(spark, documents))
    )
    assert (
        collect_multiset(groups_df, "doc_id", "n_shingles", "component_id") == expected
    )


def test_pairs_include_all_matches_between_distinct_texts(spark):
    documents = generate_near_duplicate_documents()
    min_id_by_text = {text: doc_id for doc_id, text in sorted(documents, reverse=True)}
    ids = list(min_id_by_text.values())
    expected = Counter(
        tuple(sorted((ids[a], ids[b])))
        for a, b in find_similar_pairs(map(shingles_of, min_id_by_text), Fraction(4, 5))
    )
    pairs_df, copies_df = JaccardJoin(task_shingles=8_000).pairs(
        create_documents_df(spark, documents)
    )
    assert collect_multiset(pairs_df, "left_id", "right_id") == expected
    assert collect_multiset(copies_df, "doc_id", "copy_of") == Counter(
        (doc_id, min_id_by_text[text]) for doc_id, text in documents
    )


def test_deduplicate_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = split_words(generate_text(1, 104))
    documents = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        *make_edge_case_documents(),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        with_conflicting_columns(create_documents_df(spark, documents))
    )
    expected_ids = [
        1,
        3,
        900,
        901,
        902,
        903,
        905,
        906,
        907,
        908,
        908,
        None,
        None,
        -(2**63),
    ]
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
    assert (
        deduplicated_df.columns
        == with_conflicting_columns(create_documents_df(spark, [])).columns
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(create_documents_df(spark, [])).collect() == []
