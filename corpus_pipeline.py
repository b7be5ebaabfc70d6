"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Every stage except
packing preserves its input columns. Null and empty texts pass every filter and are packed as a single end token,
rows with a null id are evaluated by their text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from stopclock.llm.decontamination import find_contamination
from stopclock.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    settle,
)
from stopclock.llm.jaccard_join import JaccardJoin
from stopclock.llm.packing import SequencePacker
from stopclock.llm.queries import table
from stopclock.llm.secret_scan import scan_secrets
from stopclock.llm.toxicity import ToxicityModel
from stopclock.session import build_session
from stopclock.sources.scratch import release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    model = ToxicityModel.fit(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), "toxic"
    )
    return restore_passthrough_columns(
        model.score(alias_passthrough_columns(docs, "text")).where("NOT is_toxic"),
        docs,
        {},
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster. Identical rows are kept once."""
    return JaccardJoin(threshold=0.8, shingle_words=5).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    flagged = find_contamination(
        alias_passthrough_columns(docs, "doc_id", "text"),
        table(spark, sf_dir, "benchmark"),
        window=10,
    )
    return restore_passthrough_columns(flagged.where("NOT contaminated"), docs, {})


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents. If present, `n_chars` is recomputed for redacted texts."""
    has_n_chars = "n_chars" in docs.columns
    scanned = scan_secrets(
        alias_passthrough_columns(docs, "text", "n_chars")
        if has_n_chars
        else alias_passthrough_columns(docs, "text")
    )
    if has_n_chars:
        scanned = scanned.withColumn(
            "n_chars", expr("if(size(secrets) > 0, length(redacted_text), n_chars)")
        )
    return restore_passthrough_columns(
        scanned.withColumn("text", col("redacted_text")), docs, {}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its token ids and their checksum."""
    return (
        SequencePacker(capacity=1024, end_id=0)
        .pieces(docs)
        .withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each output to the shared directory as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = settle(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
