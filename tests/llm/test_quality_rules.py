import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import isnotnull, isnull

from stopclock.llm.quality_rules import (
    STATISTIC_COLUMNS,
    evaluate_quality,
    add_text_statistics,
)
from stopclock.llm.robust_covariance import chi_square_quantile, fit_groups
from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_statistics(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols, num_uppercase = len(re.findall("[#*$%&|<>]", text)), sum(
        unicodedata.category(c) == "Lu" for c in text
    )
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        num_uppercase,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(5)
    fragments = ["a ", "b ", "B ", "\n", "\r\n", " ", "<é> ", "#"]
    documents = make_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ]
    expected = Counter(
        (doc_id, *compute_expected_statistics(text)) for doc_id, text in documents
    )
    assert (
        collect_multiset(
            add_text_statistics(
                with_conflicting_columns(create_documents_df(spark, documents))
            ),
            "doc_id",
            *STATISTIC_COLUMNS,
        )
        == expected
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-3)


def test_fit_groups_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    clean, contaminated = (
        rng.multivariate_normal([mean] * 3, covariance, 4000) for mean in (0, 50)
    )
    contaminated[:800] = rng.normal([56, 44, 50], 0.1, (800, 3))
    rows = [
        (cohort, vector)
        for cohort, group in enumerate([clean, contaminated])
        for vector in group.tolist()
    ]
    points_df = spark.createDataFrame(rows, "cohort long, vector array<double>")
    fits = fit_groups(points_df, [0.01] * 3).orderBy("cohort").collect()
    assert fits[0].precision == pytest.approx(
        np.linalg.inv(covariance)[np.triu_indices(3)], rel=0.15, abs=0.05
    )
    assert fits[0].log_det == pytest.approx(np.log(np.linalg.det(covariance)), abs=0.2)
    assert fits[1].mean == pytest.approx([50] * 3, abs=0.1)


def test_quality_is_evaluated_per_group(spark):
    rows = [(n, generate_text(n, 50 + n), "en", "books") for n in range(70)]
    rows += [(n, generate_text(n, n).upper(), "en", None) for n in range(100, 170)]
    rows += [(n, generate_text(n, n - 100), "de", f"site-{n}") for n in range(200, 270)]
    outliers = [
        (301, generate_text(301, 80).upper(), "en", "books"),
        (302, generate_text(302, 80), "en", None),
        (303, generate_text(303, 80).replace(" ", "### "), "de", "site-303"),
    ]
    base_rule_failures = [
        (401, generate_text(1, 49), "en", "books"),
        (402, f"{generate_text(2, 26)} " * 2 + generate_text(3, 51), "en", "books"),
    ]
    edge_cases = [
        (doc_id, text, None, None) for doc_id, text in make_edge_case_documents()
    ]
    half_repeated = [
        (403, f"{generate_text(2, 26)} " * 2 + generate_text(3, 52), None, None)
    ]
    result_df = evaluate_quality(
        with_conflicting_columns(
            spark.createDataFrame(
                rows + outliers + base_rule_failures + edge_cases + half_repeated,
                SCHEMA,
            )
        )
    )
    expected = Counter((row[0], False, True) for row in rows + half_repeated)
    expected.update(
        [(row[0], False, False) for row in outliers]
        + [(row[0], True, False) for row in base_rule_failures]
    )
    expected.update(
        (row[0], is_short, not is_short)
        for row in edge_cases
        for is_short in [len(split_words(row[1])) < 50]
    )
    assert collect_multiset(result_df, "doc_id", "base_failed", "kept") == expected
    assert result_df.where(isnull("lang") & isnotnull("distance")).isEmpty()


def test_empty_input_returns_no_rows(spark):
    result_df = evaluate_quality(spark.createDataFrame([], SCHEMA), keep_text=False)
    assert "text" not in result_df.columns and result_df.collect() == []
