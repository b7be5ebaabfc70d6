"""Detect benchmark contamination in training documents with a positional inverted index, using only Spark built-ins.

The index has one posting per word occurrence. Each phrase is looked up by its rarest terms: their postings must give
the same start position after subtracting each term's offset in the phrase. The few remaining candidates are then
verified against the document's words, so term hash collisions cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from stopclock.llm.frames import (
    ascii_lower,
    evaluate_once,
    restore_passthrough_columns,
    row_key,
    alias_passthrough_columns,
    settle,
)
from stopclock.sources.scratch import release

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Broadcast benchmark-derived tables if the phrases total at most this many words; otherwise use a shuffle join.
MAX_BROADCAST_WORDS = 500_000

# Greedily match a candidate's terms in order, collecting the earliest position of each.
_POSITIONS_SQL = """
aggregate(
    sequence(candidate.start, candidate.start + size(candidate.terms) - 1 + {slop}),
    cast(array() AS array<int>),
    (found, at) -> if(get(words, at) = get(candidate.terms, size(found)), array_append(found, at), found)
)"""
_MATCHES_SQL = """
transform(
    filter(
        transform(candidates, candidate -> struct(candidate, {positions} AS positions)),
        tried -> size(tried.positions) = size(tried.candidate.terms) AND get(tried.positions, 0) = tried.candidate.start
    ),
    tried -> struct(tried.candidate.item_id AS item_id, tried.positions AS positions)
)"""


def build_index(docs_df: DataFrame) -> DataFrame:
    """Materialize the postings (`term`, `row_key`, `position`) of all documents, sorted by term within each file.

    Requires no shuffle. Save the result to reuse it for other benchmarks without rebuilding it.
    """
    keyed_df = alias_passthrough_columns(docs_df, "doc_id", "text").select(
        row_key(), "text"
    )
    postings_df = keyed_df.select(
        "row_key", posexplode_outer(_tokenize("text")).alias("position", "word")
    )
    postings_df = postings_df.where("position IS NOT NULL").selectExpr(
        "xxhash64(word) AS term", "row_key", "position"
    )
    return settle(postings_df.sortWithinPartitions("term"))


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    lists: int = 2,
    index: DataFrame | None = None,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words from a benchmark item (`item_id`, `text`).

    Shorter items form a single window. `slop` is the total number of extra words allowed between a window's words.
    `lists` is the number of posting lists intersected per window. `index` is an optional `build_index(docs_df)` result.

    Adds `matches` (`item_id` and zero-based word `positions`), `n_words`, `n_hit` (words in any match), `item_ids`
    (sorted strings) and `contaminated`. Null texts and texts with no words never match, in either input, and an empty
    benchmark yields no matches. Documents with null or duplicate IDs are evaluated on their own text. Items that
    share an ID count once; items with a null ID contribute to `n_hit` but are omitted from `item_ids`.
    """
    if window < 1 or slop < 0 or not 1 <= lists <= 30:
        raise ValueError(
            "Give a window of at least one word, no negative slop, and 1 to 30 lists."
        )
    input_df = alias_passthrough_columns(docs_df, "doc_id", "text")
    phrases_df = settle(_extract_phrases(benchmark, window))
    join_hint = (
        "broadcast" if phrases_df.count() * window <= broadcast_words else "merge"
    )
    postings_df = build_index(input_df) if index is None else index
    starts_df = _intersect_postings(
        postings_df,
        settle(_select_probe_terms(postings_df, phrases_df, lists, join_hint)).hint(
            join_hint
        ),
        slop,
    )
    candidates_df = settle(
        starts_df.join(phrases_df.hint(join_hint), "phrase")
        .groupBy("row_key")
        .agg(
            sort_array(collect_list(struct("start", "item_id", "terms"))).alias(
                "candidates"
            )
        )
    )
    if index is None:
        release(postings_df)

    matches_sql = _MATCHES_SQL.format(positions=_POSITIONS_SQL.format(slop=slop))
    verified_df = (
        input_df.select("*", row_key())
        # Force a sort-merge join: candidates scale with the corpus but compress so well Spark would broadcast them.
        .join(candidates_df.hint("merge"), "row_key", "left")
        .select(
            "*",
            evaluate_once(
                when(col("candidates").isNotNull(), _tokenize("text")), "words"
            ),
        )
        .select(
            "*", evaluate_once(expr(f"coalesce({matches_sql}, array())"), "matches")
        )
    )
    result_exprs = {
        "matches": "matches",
        "n_words": regexp_count(coalesce("text", lit("")), lit(TERM_PATTERN)).cast(
            "long"
        ),
        "n_hit": "bigint(size(array_distinct(flatten(matches.positions))))",
        "item_ids": "sort_array(array_distinct(array_compact(matches.item_id)))",
        "contaminated": "size(matches) > 0",
    }
    return restore_passthrough_columns(verified_df, docs_df, result_exprs)


def _tokenize(text_column: str) -> Column:
    return regexp_extract_all(ascii_lower(text_column), lit(TERM_PATTERN), 0)


def _extract_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct n-grams as `terms`, with a 128-bit hash key in `phrase`."""
    items_df = alias_passthrough_columns(benchmark, "item_id", "text").select(
        "item_id", evaluate_once(_tokenize("text"), "words")
    )
    return (
        items_df.where("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window} + 1, 1))) AS first",
        )
        .selectExpr(
            "string(item_id) AS item_id", f"slice(words, first, {window}) AS terms"
        )
        .distinct()
        .withColumn(
            "phrase", expr("substring(unhex(sha2(array_join(terms, ' '), 256)), 1, 16)")
        )
    )


def _select_probe_terms(
    postings_df: DataFrame, phrases_df: DataFrame, lists: int, join_hint: str
) -> DataFrame:
    """Select each phrase's rarest terms and assign each a bit flag. Drop phrases with a term missing from the index."""
    terms_df = (
        phrases_df.select("phrase", posexplode("terms").alias("offset", "word"))
        .selectExpr("phrase", "offset", "xxhash64(word) AS term")
        .distinct()
    )
    distinct_terms_df = terms_df.select("term").distinct().hint(join_hint)
    frequencies_df = settle(
        postings_df.join(distinct_terms_df, "term", "semi").groupBy("term").count()
    )
    return (
        terms_df.join(frequencies_df.hint(join_hint), "term", "left")
        .groupBy("phrase")
        .agg(
            F.slice(
                sort_array(collect_list(struct("count", "offset", "term"))), 1, lists
            ).alias("rarest")
        )
        .where("rarest[0].count IS NOT NULL")
        .selectExpr(
            "phrase",
            "shiftleft(1, size(rarest)) - 1 AS all_bits",
            "posexplode(rarest) AS (rank, probe)",
        )
        .selectExpr(
            "phrase",
            "probe.term",
            "probe.offset",
            "shiftleft(1, rank) AS bit",
            "all_bits",
        )
    )


def _intersect_postings(
    postings_df: DataFrame, probes_df: DataFrame, slop: int
) -> DataFrame:
    """Intersect posting lists to find the candidate start positions consistent with all of a phrase's probe terms."""
    return (
        postings_df.join(probes_df, "term")
        .withColumn(
            "start",
            expr(f"explode(sequence(position - offset - {slop}, position - offset))"),
        )
        .where("start >= 0")
        .groupBy("phrase", "row_key", "start")
        .agg(expr("bit_or(bit) = max(all_bits) AS agreed"))
        .where("agreed")
    )
