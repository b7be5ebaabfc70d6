"""Toxicity grading with cumulative-link ordinal regression (McCullagh, 1980).

Each text has one latent score, a weighted sum of sparse features. The probability that its grade exceeds `k` is the
logistic function of that score minus threshold `k`, so all grades share the same weights. The features are the log
counts of predictive terms, with non-negative weights, and the log length of the text, with a non-positive weight.
A term is a word or a stem, such as `idiot-`, which lets the model generalise to word forms not seen in training.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    flatten,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sort_array,
    when,
)

from stopclock.llm.frames import (
    evaluate_once,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from stopclock.llm.samples import sample_labelled_docs
from stopclock.sources.scratch import release

# Lengths of the word prefixes used as stems.
STEM_LENGTHS = range(4, 9)
# Feature selection thresholds. Lift is how many times more common a term is in toxic texts than in clean ones.
# Evidence is its toxic document count times log(lift), and filters out rare terms that look predictive by chance.
MIN_LIFT, MIN_EVIDENCE = 8.0, 10.0
# L2 regularisation strength, relative to the sample's total log-likelihood. L2 spreads the weight across co-occurring
# terms, whereas L1 would keep one and zero out the others.
L2_PENALTY = 0.02
STEPS, STEP_SIZE = 800, 0.3

# A word and its stems, with a null for each stem length that exceeds the word's length.
_STEMS_SQL = ", ".join(
    f"if(length(word) >= {size}, left(word, {size}) || '-', NULL)"
    for size in STEM_LENGTHS
)
_TERMS_SQL = f"array(word, {_STEMS_SQL})"
# Run-length encode a sorted term list: find the last index of each run, then derive the counts from those indices.
_RUN_ENDS_SQL = "array_compact(transform(known, (term, at) -> if(term = get(known, at + 1), NULL, at)))"
_TERM_COUNTS_SQL = "transform(ends, (last, run) -> struct(known[last] AS term, last - coalesce(get(ends, run - 1), -1) AS count))"


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal toxicity model. Grades range from 0 (non-toxic) to the number of thresholds."""

    term_weights: dict[str, float]
    length_weight: float
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 20_000,
        max_terms: int = 2_000,
        grade_cutoffs: Sequence[int] = (5, 12),
    ) -> "ToxicityModel":
        """Fit the grades in `labels[label_col]` using up to `max_rows` labelled texts and `max_terms` predictive terms.

        Binary (0/1) labels are treated as flags rather than grades. In that case an initial fit identifies the toxic
        words, and a flagged text moves up one grade for each value in `grade_cutoffs` its toxic word count reaches.
        If there are no toxic examples, the model scores every text as non-toxic.
        """
        sample = sample_labelled_docs(docs, labels, label_col, max_rows)
        vocabulary = _select_predictive_terms(sample, max_terms)
        features_df = _with_features(sample, vocabulary).select(
            "doc_id", "label", "n_words", "features", "telling"
        )
        rows = sorted(features_df.collect())
        release(sample)
        grades = np.array([row.label for row in rows], int)
        if not grades.any():
            return cls({}, 0.0, ())

        term_to_index = {term: index for index, term in enumerate(vocabulary)}
        entries = [
            (row_index, term_to_index[term], count)
            for row_index, row in enumerate(rows)
            for term, count in row.features
        ]
        row_indices, term_indices, counts = np.array(entries, int).reshape(-1, 3).T
        features = _FeatureMatrix(
            row_indices,
            term_indices,
            np.log1p(counts),
            np.log1p([row.n_words for row in rows]),
            len(vocabulary),
        )
        weights, length_weight, thresholds = _maximise_likelihood(features, grades)
        if grades.max() == 1 and grade_cutoffs:
            toxic_terms = {
                term for term, weight in zip(vocabulary, weights) if weight > 0
            }
            toxic_word_counts = [
                sum(
                    not toxic_terms.isdisjoint(word_terms) for word_terms in row.telling
                )
                for row in rows
            ]
            grades = grades * (
                1 + np.searchsorted(grade_cutoffs, toxic_word_counts, side="right")
            )
            weights, length_weight, thresholds = _maximise_likelihood(features, grades)
        term_weights = {
            term: weight
            for term, weight in zip(vocabulary, weights.tolist())
            if weight > 0
        }
        return cls(term_weights, length_weight, tuple(thresholds.tolist()))

    def score(self, docs: DataFrame, decision_threshold: float = 0.5) -> DataFrame:
        """Add `grade_probabilities`, the expected `severity`, the median `grade`, `toxic_probability` and `is_toxic`.

        `toxic_probability` is the probability of a grade above 0; `is_toxic` is true when it is at least
        `decision_threshold`. Scores depend only on the text. A text that is null or has no words gets grade 0 with
        probability 1.
        """
        entries = ", ".join(
            f"{term!r}, {weight:.17e}D" for term, weight in self.term_weights.items()
        )
        weights = F.expr(f"cast(map({entries}) AS map<string, double>)")
        latent = aggregate(
            "features",
            self.length_weight * log1p("n_words"),
            lambda acc, feature: acc
            + weights[feature["term"]] * log1p(feature["count"]),
        )
        tail_probs = [
            when(
                col("n_words") > 0, 1 / (1 + exp(threshold - col("latent")))
            ).otherwise(0.0)
            for threshold in self.thresholds
        ] + [lit(0.0)]
        output_cols = {
            "grade_probabilities": array(
                *(
                    lower - upper
                    for lower, upper in zip([lit(1.0), *tail_probs], tail_probs)
                )
            ),
            "severity": sum(tail_probs),
            "grade": sum(
                (probability >= 0.5).cast("int") for probability in tail_probs
            ),
            "toxic_probability": tail_probs[0],
            "is_toxic": tail_probs[0] >= decision_threshold,
        }
        features_df = _with_features(
            alias_passthrough_columns(docs, "text"), list(self.term_weights)
        )
        return restore_passthrough_columns(
            features_df.select("*", evaluate_once(latent, "latent")), docs, output_cols
        )


def _build_in_predicate(expr: str, terms: Iterable[str]) -> str:
    """Build an IN predicate as a SQL string, since creating a Column for each of thousands of terms takes seconds."""
    return f"{expr} IN ({', '.join(map(repr, terms)) or 'NULL'})"


def _tokenize() -> Column:
    return regexp_extract_all(
        F.lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _with_features(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add `n_words`, `telling` (the vocabulary terms of each matching word) and `features` (`term`, `count` pairs)."""
    # Prefilter on the word prefix, which rules out nearly every word before its stems are generated.
    prefixes = sorted({term[: STEM_LENGTHS.start] for term in vocabulary})
    is_candidate = _build_in_predicate(f"left(word, {STEM_LENGTHS.start})", prefixes)
    in_vocabulary = _build_in_predicate("term", vocabulary)
    matched_terms = F.expr(
        f"transform(filter(words, word -> {is_candidate}), word -> filter({_TERMS_SQL}, term -> {in_vocabulary}))"
    )
    return (
        df.select("*", evaluate_once(_tokenize(), "words"))
        .select(
            "*",
            evaluate_once(
                F.filter(matched_terms, lambda terms: F.size(terms) > 0), "telling"
            ),
        )
        .select("*", evaluate_once(sort_array(flatten("telling")), "known"))
        .select("*", evaluate_once(F.expr(_RUN_ENDS_SQL), "ends"))
        .withColumns({"n_words": F.size("words"), "features": F.expr(_TERM_COUNTS_SQL)})
    )


def _select_predictive_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return up to `max_terms` terms that predict toxicity, ranked by evidence."""
    count_exprs = [
        count_if(col("label") > 0).alias("toxic"),
        count_if(col("label") == 0).alias("clean"),
    ]
    n_toxic, n_clean = sample.agg(*count_exprs).first()
    lift = (col("toxic") / (n_toxic + 1)) / ((col("clean") + 0.5) / (n_clean + 1))
    evidence = col("toxic") * log(lift)
    top_terms = (
        sample.repartition(sample.sparkSession.sparkContext.defaultParallelism)
        .select(
            "label", evaluate_once(sort_array(array_distinct(_tokenize())), "words")
        )
        .selectExpr(
            "label",
            "inline_outer(arrays_zip(words, concat(array(''), words))) AS (word, previous)",
        )
        .selectExpr("label", "previous", f"explode({_TERMS_SQL}) AS term")
        # Count each stem once per text by keeping only the first sorted word that has it.
        .where("NOT startswith(previous, trim(TRAILING '-' FROM term))")
        .groupBy("term")
        .agg(*count_exprs)
        .where((lift >= MIN_LIFT) & (evidence >= MIN_EVIDENCE))
        .orderBy(desc(evidence), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse document-term matrix in coordinate (COO) format, with the log length of each text."""

    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    width: int


def _maximise_likelihood(
    features: _FeatureMatrix, grades: np.ndarray
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit the term weights, length weight and thresholds with Adam, projecting onto the constraints after each step."""
    mean_length = features.lengths.mean()
    parameters = np.concatenate([np.zeros(features.width + 1), np.arange(grades.max())])
    weights, length_weight, thresholds = np.split(
        parameters, [features.width, features.width + 1]
    )
    margins = 1e-3 * np.arange(len(thresholds))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        latent = length_weight * (features.lengths - mean_length)
        latent += np.bincount(
            features.texts, features.values * weights[features.terms], len(grades)
        )
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        cdf_lower, cdf_upper = (
            0.5 + 0.5 * np.tanh((cutpoints[grades + side] - latent) / 2)
            for side in (0, 1)
        )
        # Gradient term that keeps the thresholds on either side of an observed grade apart.
        gap_term = (1 / np.expm1(np.diff(cutpoints)))[grades]
        grad_latent = 1 - cdf_lower - cdf_upper
        grad_cutpoints = np.bincount(
            grades, cdf_lower + gap_term, len(cutpoints)
        ) + np.bincount(grades + 1, cdf_upper - 1 - gap_term, len(cutpoints))
        grad_weights = np.bincount(
            features.terms,
            features.values * grad_latent[features.texts],
            features.width,
        )
        grad_length = (
            grad_latent @ (features.lengths - mean_length) + L2_PENALTY * length_weight
        )
        gradient = np.concatenate(
            [grad_weights + L2_PENALTY * weights, grad_length, grad_cutpoints[1:-1]]
        )

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.98 * second_moment + 0.02 * gradient**2
        parameters -= (
            STEP_SIZE
            * (1 - step / STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        weights[:], length_weight[:] = np.maximum(weights, 0), np.minimum(
            length_weight, 0
        )
        thresholds[:] = np.maximum.accumulate(thresholds - margins) + margins
    return weights, length_weight.item(), thresholds + length_weight * mean_length
