import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stopclock.llm.quality_classifier import SubwordClassifier, Subwords
from stopclock.llm.samples import sample_labelled_docs
from stopclock.llm.toxicity import ToxicityModel
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

# Made-up placeholders for toxic words.
TOXIC_WORDS = ["blarg", "snerk", "grôk"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_sample_is_bounded_and_deduplicated(spark):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_text(min(doc_id, 5), 20)) for doc_id in range(30)]
        + [(1, generate_text(1, 20)), (40, None)],
    )
    labels_df = create_labels_df(
        spark, [(doc_id, 0) for doc_id in range(1, 99)] + [(1, 1), (0, None), (None, 1)]
    )
    expected = Counter([(1, 1), (2, 0), (3, 0), (4, 0), (5, 0), (40, 0)])
    assert (
        collect_multiset(
            sample_labelled_docs(docs_df, labels_df, "label", 100), "doc_id", "label"
        )
        == expected
    )
    assert sample_labelled_docs(docs_df, labels_df, "label", 2).count() <= 2


def test_scoring_and_training_use_same_feature_weights():
    texts = pa.array(["a tést tést tést of words", None, "", "\U0001f68b a"])
    subwords = Subwords.of(texts, 97)
    embeddings = np.random.default_rng(0).normal(size=(97, 3))
    for text_index, mean in enumerate(subwords.means(embeddings)):
        features, weights = subwords.shares(text_index)
        assert weights @ embeddings[features] == pytest.approx(mean, abs=1e-6)


def test_subword_classifier_generalizes_to_unseen_words_and_scores_edge_cases(spark):
    def make_text(doc_id):
        # Corrupt every third document with words that appear in no other document.
        words = generate_text(doc_id, 40).split()
        return " ".join(
            words if doc_id % 3 else [f"{word}{doc_id}$$" for word in words]
        )

    documents = [
        (doc_id, make_text(doc_id)) for doc_id in range(300)
    ] + make_edge_case_documents()
    docs_df = with_conflicting_columns(create_documents_df(spark, documents))
    labels_df = create_labels_df(
        spark,
        [(doc_id, min(doc_id % 3, 1)) for doc_id in range(200)] + [(900, 0), (906, 1)],
    )
    model = SubwordClassifier.fit(
        docs_df, labels_df, "label", buckets=1 << 12, passes=2
    )
    scored_rows = model.score(docs_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        (row.score > 0.5) == bool(row.doc_id % 3)
        for row in scored_rows
        if row.doc_id in range(200, 300)
    )

    refitted_model = SubwordClassifier.fit(
        docs_df.repartition(5), labels_df, "label", buckets=1 << 12, passes=2
    )
    assert np.array_equal(refitted_model.embeddings, model.embeddings)


def generate_graded_documents():
    rng = random.Random(1)
    for doc_id in range(800):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        toxic_words = rng.choices(TOXIC_WORDS, k=[0, 2, 7, 25][grade])
        yield doc_id, f"{generate_text(doc_id, rng.randint(20, 80))} {'! '.join(toxic_words).upper()}", grade


@pytest.mark.parametrize("highest_label", [3, 1])
def test_predicts_held_out_grades_from_ordinal_or_binary_labels(spark, highest_label):
    graded_docs = list(generate_graded_documents())
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [row[:2] for row in graded_docs] + make_edge_case_documents()
        )
    )
    labels_df = create_labels_df(
        spark,
        [(doc_id, min(grade, highest_label)) for doc_id, _, grade in graded_docs[:600]],
    )
    model = ToxicityModel.fit(docs_df, labels_df, "label")
    assert set(model.term_weights) == {
        *TOXIC_WORDS,
        "blar-",
        "blarg-",
        "sner-",
        "snerk-",
        "grôk-",
    }
    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(
        model.thresholds
    )

    rows = model.score(docs_df).collect()
    true_grades = {doc_id: grade for doc_id, _, grade in graded_docs}
    assert len(rows) == len(graded_docs) + len(make_edge_case_documents())
    assert all(row.is_toxic == bool(true_grades.get(row.doc_id)) for row in rows)
    assert (
        sum(
            row.grade == true_grades[row.doc_id]
            for row in rows
            if row.doc_id in range(600, 800)
        )
        >= 195
    )
    for row in rows:
        assert min(row.grade_probabilities) >= 0 and sum(
            row.grade_probabilities
        ) == pytest.approx(1)
        assert row.severity == pytest.approx(np.dot(row.grade_probabilities, range(4)))


def test_stems_match_unseen_variants_of_toxic_words(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 60) + (
            f" blarg{doc_id}ish Blarg{doc_id}ing" if doc_id % 5 == 0 else " bland blaze"
        )

    docs_df = create_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)]
    )
    model = ToxicityModel.fit(
        docs_df,
        create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(200)]),
        "label",
    )
    assert set(sorted(model.term_weights, key=model.term_weights.get)[-2:]) == {
        "blar-",
        "blarg-",
    }
    assert collect_multiset(model.score(docs_df), "doc_id", "is_toxic") == Counter(
        (n, n % 5 == 0) for n in range(300)
    )


def test_latent_score_counts_every_word_and_stem(spark):
    model = ToxicityModel(
        {"ugh": 0.5, "blar-": 0.25, "blarg": 1.0, "snerkish-": 2.0}, -0.5, (1.0,)
    )
    texts = ["ugh blarg, BLARG blare ughs bla snerkis snerkishly", "blarg " * 50_000]
    latent_scores = [
        2.5 * np.log(2) + 0.25 * np.log(4) + np.log(3) - 0.5 * np.log(9),
        0.75 * np.log(50_001),
    ]
    rows = (
        model.score(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.toxic_probability for row in rows] == pytest.approx(
        1 / (1 + np.exp(1 - np.array(latent_scores)))
    )


def test_models_are_neutral_without_labels_and_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [(1, "blarg")])
    empty_docs_df = create_documents_df(spark, [])
    empty_labels_df = create_labels_df(spark, [])
    quality_model, toxicity_model = (
        model_cls.fit(empty_docs_df, empty_labels_df, "label")
        for model_cls in (SubwordClassifier, ToxicityModel)
    )
    assert collect_multiset(quality_model.score(docs_df), "score") == {(0.5,): 1}
    assert collect_multiset(toxicity_model.score(docs_df), "severity", "is_toxic") == {
        (0.0, False): 1
    }
    assert (
        quality_model.score(empty_docs_df).collect()
        == toxicity_model.score(empty_docs_df).collect()
        == []
    )
