import pytest

from stopclock.llm import queries
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, small_sample, query):
    assert_same_rows(
        query(spark, small_sample),
        run_sql(queries.get_reference_sql(query.__name__), small_sample),
    )


@pytest.mark.parametrize(
    ("query", "is_right", "accuracy"),
    [
        (queries.quality_scores, "predicted = quality", 0.97),
        (queries.toxicity_grades, "int(is_toxic) = toxic", 0.95),
    ],
)
def test_classifiers_meet_accuracy_threshold_on_held_out_data(
    spark, medium_sample, query, is_right, accuracy
):
    labels_df = queries.table(spark, medium_sample, "labels")
    held_out_df = (
        query(spark, medium_sample).where("held_out").join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy
