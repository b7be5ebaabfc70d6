"""Flag documents whose statistics are outliers for their language and source, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from stopclock.llm.arrays import WORD_PATTERN
from stopclock.llm.frames import (
    broadcast_if_small,
    evaluate_once,
    restore_passthrough_columns,
    alias_passthrough_columns,
    settle,
)
from stopclock.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    squared_mahalanobis,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Document features, transformed to be roughly normal. Each maps to a minimum standard deviation: the variation
# expected in any corpus. Length is excluded because a long text does not imply low quality.
FEATURE_STDDEV_FLOORS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}

# Word trigrams are first sorted as longs, with the hash in the high bits and the position in the low bits. Only
# trigrams with a duplicate hash are then compared as strings.
_TRIGRAM_HASHES_SQL = """
sort_array(transform(
    slice(words, 1, greatest(size(words) - 2, 0)),
    (word, at) -> shiftleft(xxhash64(word, words[at + 1], words[at + 2]), 32) | at
))"""
_CANDIDATE_TRIGRAMS_SQL = """
sort_array(transform(
    filter(hashed, (this, at) -> (this >> 32) IN (get(hashed, at - 1) >> 32, get(hashed, at + 1) >> 32)),
    this -> named_struct(
        'triple', array_join(slice(words, int(this & 2147483647) + 1, 3), ' '), 'start', int(this & 2147483647)
    )
))"""
_REPEAT_WORDS_SQL = """
size(array_distinct(flatten(transform(
    filter(triples, (this, at) -> this.triple IN (get(triples, at - 1).triple, get(triples, at + 1).triple)),
    repeated -> array(repeated.start, repeated.start + 1, repeated.start + 2)
))))"""


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTIC_COLUMNS` for each text, without a shuffle. All are 0 for null or blank text.

    `word_chars` counts code points in words, `n_symbols` counts the characters `#*$%&|<>`, and `n_capitals` counts
    uppercase letters. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    text = coalesce("text", lit(""))
    tokenized = (
        alias_passthrough_columns(docs, "text")
        .select(
            "*",
            evaluate_once(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
                "lines",
            ),
        )
        .select(
            "*", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0), "words")
        )
        .select("*", evaluate_once(expr(_TRIGRAM_HASHES_SQL), "hashed"))
        .select("*", evaluate_once(expr(_CANDIDATE_TRIGRAMS_SQL), "triples"))
    )
    counts = [
        size("words"),
        F.length(array_join("words", "")),
        regexp_count(text, lit("[#*$%&|<>]")),
        size("lines") - size(array_distinct("lines")),
        expr(_REPEAT_WORDS_SQL),
        size("lines"),
        regexp_count(text, lit(r"\p{Lu}")),
    ]
    return restore_passthrough_columns(
        tokenized,
        docs,
        {name: count.cast("long") for name, count in zip(STATISTIC_COLUMNS, counts)},
    )


def evaluate_quality(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.99999,
    min_group_size: int = 50,
    keep_text: bool = True,
) -> DataFrame:
    """Add the text statistics, `base_failed`, the Mahalanobis `distance` from the group's robust fit, and `kept`.

    The base rule rejects texts with fewer than `min_words` words (including null and empty texts) or more than
    `max_repeat_percent` percent repeated words. The remaining texts are used to fit their group, with duplicates
    counted once, and are kept if their squared distance is within the chi-square `confidence` quantile.

    Null is treated as a regular grouping value. Groups with fewer than `min_group_size` eligible texts are rolled up
    by dropping `group_cols` one at a time from the right. Texts whose group is still too small get a null distance
    and are kept. Setting `keep_text=False` drops `text` from the result, which avoids storing a copy of the corpus.
    """
    base_failed = expr(
        f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    vector = when(~base_failed, array(*map(expr, FEATURE_STDDEV_FLOORS)))
    stats = add_text_statistics(
        alias_passthrough_columns(docs, "text", *group_cols)
    ).withColumns(
        {
            "base_failed": base_failed,
            "vector": vector,
            "pools": _rollup_keys(group_cols),
        }
    )
    stats = settle(stats if keep_text else stats.withColumn("text", lit("")))

    distinct_vectors = settle(
        stats.where("NOT base_failed").select("pools", "vector").distinct()
    )
    cohorts = broadcast_if_small(
        _assign_cohorts(distinct_vectors, len(group_cols), min_group_size)
    )
    points = settle(distinct_vectors.join(cohorts, "pools").select("cohort", "vector"))
    fits = broadcast_if_small(fit_groups(points, list(FEATURE_STDDEV_FLOORS.values())))

    scored = stats.join(cohorts, "pools", "left").join(fits, "cohort", "left")
    scored = scored.withColumn(
        "distance", sqrt(squared_mahalanobis(len(FEATURE_STDDEV_FLOORS)))
    )
    max_distance = chi_square_quantile(confidence, len(FEATURE_STDDEV_FLOORS)) ** 0.5
    output_cols = {
        name: name for name in (*STATISTIC_COLUMNS, "base_failed", "distance")
    }
    result = restore_passthrough_columns(
        scored,
        docs,
        output_cols
        | {"kept": f"NOT base_failed AND coalesce(distance <= {max_distance}D, true)"},
    )
    return result if keep_text else result.drop("text")


def _rollup_keys(group_cols: Sequence[str]) -> Column:
    """Return a row's hashed grouping key at each rollup level, from its own group up to the global level."""
    prefix_lengths = range(len(group_cols), -1, -1)
    return array(
        *(
            xxhash64(to_json(struct(lit(length), *group_cols[:length])))
            for length in prefix_lengths
        )
    )


def _assign_cohorts(
    points: DataFrame, max_level: int, min_group_size: int
) -> DataFrame:
    """Assign each group the first rollup key in `pools` with enough rows, excluding groups assigned at finer levels."""
    sizes = points.groupBy("pools").count().withColumn("cohort", lit(None).cast("long"))
    for level in range(max_level + 1):
        sizes = settle(sizes.withColumn("pool", col("pools")[level]))
        totals = (
            sizes.where("cohort IS NULL")
            .groupBy("pool")
            .agg(F.sum("count").alias("total"))
        )
        sizes = sizes.join(totals, "pool", "left").selectExpr(
            "pools",
            "count",
            f"coalesce(cohort, if(total >= {min_group_size}, pool, NULL)) AS cohort",
        )
    return settle(sizes.where("cohort IS NOT NULL").select("pools", "cohort"))
