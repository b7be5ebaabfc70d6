"""Named corpus queries. Each takes a SparkSession and a folder of tables, and applies one operator to a full table.

Queries return counts and digests instead of the operators' text output. Where a result can be expressed in plain SQL,
a reference SQL file is stored next to this module, and the tests compare the query against it.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from stopclock.llm.decontamination import find_contamination
from stopclock.llm.jaccard_join import JaccardJoin
from stopclock.llm.packing import SequencePacker
from stopclock.llm.quality_classifier import SubwordClassifier
from stopclock.llm.quality_rules import evaluate_quality
from stopclock.llm.secret_scan import SECRET_KINDS, PATTERNS, scan_secrets
from stopclock.llm.substring_dedup import remove_repeated_passages
from stopclock.llm.toxicity import ToxicityModel
from stopclock.llm.warc import read_archives, resolve_revisits, write_archives
from stopclock.sources.scratch import new_scratch_path


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents; return per-document counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"), window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    grouped = JaccardJoin(threshold=0.8, shingle_words=5).groups(
        table(spark, folder, "documents")
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    matches = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10
    )
    return matches.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and read back each page's metadata."""
    archive_path = new_scratch_path(spark, "warc")
    write_archives(table(spark, folder, "pages"), archive_path, min_revisit_bytes=0)
    records = resolve_revisits(read_archives(spark, archive_path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a classifier on the training split and return each document's probability of being high quality."""
    docs = table(spark, folder, "documents")
    model = SubwordClassifier.fit(
        docs, table(spark, folder, "labels").where(~_is_held_out()), "quality"
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it is an outlier for its language and source."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return evaluate_quality(docs, keep_text=False).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "distance"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus the spans of all detected secrets.

    A pattern-matched span covers the full match, so the span of an assignment includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def build_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        text = concat_ws(":", kind, start, end).alias("text")
        return struct(start, array_position(lit(list(SECRET_KINDS)), kind), end, text)

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, build_span))["text"], ",")

    return scan_secrets(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece with its position in a 1024-token sequence and a checksum of its token ids."""
    pieces = SequencePacker(capacity=1024, end_id=0).pieces(
        table(spark, folder, "documents")
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity model on the training split and return each document's expected severity and toxicity flag."""
    docs = table(spark, folder, "documents")
    model = ToxicityModel.fit(
        docs, table(spark, folder, "labels").where(~_is_held_out()), "toxic"
    )
    return model.score(docs).select(
        "doc_id",
        "is_toxic",
        "toxic_probability",
        "severity",
        "grade",
        _is_held_out().alias("held_out"),
    )
