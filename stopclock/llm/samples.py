"""Deterministic, size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from stopclock.llm.arrays import WORD_PATTERN
from stopclock.llm.frames import evaluate_once, alias_passthrough_columns, settle


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` full documents (`doc_id`, `text`, `label`) by a hash of `doc_id`.

    Null and negative labels, and labels with no matching document, are ignored. If an id has several labels, the
    highest is used. Exact duplicates and most near-duplicates are removed within each label, so that a heavily
    duplicated text cannot dominate a model.
    """
    texts = alias_passthrough_columns(docs, "doc_id", "text").select(
        "doc_id", coalesce("text", lit("")).alias("text")
    )
    sampled_labels = (
        alias_passthrough_columns(labels, "doc_id", label_col)
        .where(col(label_col).cast("int") >= 0)
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .join(texts, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    min_hash_sql = (
        "array_min(transform(words, (word, at) -> xxhash64(slice(words, at + 1, 5))))"
    )
    return settle(
        texts.join(broadcast(sampled_labels), "doc_id")
        .select(
            "*",
            evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0), "words"),
        )
        .groupBy("label", expr(min_hash_sql).alias("min_hash"))
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "label")
    )
