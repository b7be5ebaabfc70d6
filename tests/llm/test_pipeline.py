from collections import Counter

import pytest

import corpus_pipeline
from stopclock.sources.scratch import materialize
from tests.llm.corpus import collect_multiset, make_edge_case_documents, generate_text

SCHEMA = "doc_id long, text string, n_chars long, is_toxic string, contaminated string, secrets string, digest string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the pipeline's input tables as Parquet and return their directory.

    IDs below 20 are toxic, 101 and 102 are exact and near duplicates of 100, 103 overlaps the benchmark,
    and 104 contains a fake credential.
    """
    documents = [
        (n, generate_text(n, 80) + " blarg snerk blarg" * (n < 20)) for n in range(101)
    ] + make_edge_case_documents()
    documents += [
        (101, generate_text(100, 80)),
        (102, generate_text(100, 78)),
        (103, f"{generate_text(103, 50)} {generate_text(500, 10)}"),
    ]
    documents += [(104, 'set pwd = "Zx81!kq-77" here')]
    tables = {
        "documents": (
            [(doc_id, text, len(text or ""), *"abcd") for doc_id, text in documents],
            SCHEMA,
        ),
        "labels": ([(n, int(n < 20)) for n in range(5, 90)], "doc_id long, toxic int"),
        "benchmark": ([(1, generate_text(500, 30))], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_affects_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = [range(20), [101, 102, 904, 908, None, 2**63 - 1], [103], []]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        assert collect_multiset(output_df, "doc_id") + Counter(
            (doc_id,) for doc_id in dropped_ids
        ) == collect_multiset(docs_df, "doc_id")
        changed_rows = collect_multiset(output_df, *docs_df.columns) - collect_multiset(
            docs_df, *docs_df.columns
        )
        docs_df = output_df
        assert changed_rows == (
            {} if dropped_ids else {(104, 'set pwd = "[SECRET]" here', 25, *"abcd"): 1}
        )
    assert collect_multiset(
        corpus_pipeline.run(spark, folder).where("start = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_empty_input_returns_no_rows(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).collect() == []
