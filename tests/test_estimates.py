"""Tests comparing sketches with exact counts, and models with their baselines on the holdout period."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stopclock import Dataset
from stopclock.analytics import summaries
from stopclock.models import delay_risk, headway_forecast, service_profiles
from stopclock.models.medians import MedianModel
from stopclock.operators import headways, visits
from stopclock.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    bus,
    create_df,
    create_raw_logs,
    to_sorted_tuples,
    values,
)

SPLIT_DATE = date(2024, 3, 5)


@pytest.fixture(scope="module")
def arrivals(spark, medium_sample):
    return materialize(visits.arrivals(Dataset(spark, medium_sample).raw_logs()))


def test_finds_hotspots_when_cardinality_exceeds_sketch_capacity(spark):
    stop_id_expr = "CASE WHEN id < 60000 THEN 'hub' WHEN id < 62000 THEN 'edge' WHEN id < 62999 THEN 'low' ELSE string(id) END"
    snapshots_df = spark.sql(
        f"SELECT 'bus' mode, '8' route, {stop_id_expr} stop_id, true is_delayed FROM range(200000)"
    )
    hotspots = to_sorted_tuples(
        summaries.find_delay_hotspots(snapshots_df, min_share=0.01),
        "stop_id",
        "delayed_estimate",
        "mode_total",
    )
    assert hotspots == [
        ("edge", pytest.approx(2000, abs=1000), 200_000),
        ("hub", pytest.approx(60000, abs=1000), 200_000),
    ]


def test_median_model_falls_back_to_coarser_groups(spark):
    schema = "kind string, place string, target double"
    training_df = create_df(
        spark,
        [("a", None, 1), ("a", None, 3), ("a", "rare", 50), ("b", "x", 7)],
        schema,
    )
    model = MedianModel.fit(
        training_df,
        "target",
        [("kind", "place"), ("kind",)],
        min_examples=2,
        decimals=0,
        default=9,
    )
    test_df = create_df(
        spark, [("a", None), ("a", "rare"), ("b", "x"), (None, None)], schema
    )
    assert [row[-1] for row in to_sorted_tuples(model.predict(test_df, "answer"))] == [
        3,
        2,
        9,
        9,
    ]


def test_forecasts_beat_series_mean_without_holdout_leakage(arrivals):
    headways_df = materialize(headways.headways(arrivals))
    holdout = headway_forecast.holdout(headways_df, SPLIT_DATE)
    (score,) = holdout.report()
    assert score.model <= 0.7 * score.baseline
    assert all(
        1 <= minutes <= 120
        for minutes in values(holdout.predictions, "forecast_minutes")
    )
    perturbed_headway = when(
        col("collected_date") < SPLIT_DATE, col("headway_minutes")
    ).otherwise(120)
    perturbed_holdout = headway_forecast.holdout(
        headways_df.withColumn("headway_minutes", perturbed_headway), SPLIT_DATE
    )
    assert_same_rows(
        perturbed_holdout.predictions.drop("actual_minutes"),
        holdout.predictions.drop("actual_minutes"),
    )


def test_delay_risk_ranks_delayed_arrivals_higher(arrivals):
    holdout = delay_risk.holdout(arrivals, SPLIT_DATE)
    predictions_pdf = holdout.predictions.toPandas()
    num_delayed = predictions_pdf.is_delayed.sum()
    num_on_time = (~predictions_pdf.is_delayed).sum()
    auc = (
        predictions_pdf.delay_probability.rank()[predictions_pdf.is_delayed].sum()
        - num_delayed * (num_delayed + 1) / 2
    ) / (num_delayed * num_on_time)
    scores = {score.metric: score for score in holdout.report()}
    assert predictions_pdf.delay_probability.between(0, 1).all()
    assert auc >= 0.75 and scores["area_under_roc"].model == pytest.approx(
        auc, abs=0.002
    )
    assert scores["mean_squared_error"].model < scores["mean_squared_error"].baseline


def test_delay_features_only_use_data_at_least_thirty_minutes_old(spark):
    def compute_recent_at_stop(*rows):
        history_df = visits.arrivals(
            create_raw_logs(
                spark, [row | {"is_delayed": True} for row in (*rows, bus("11:00"))]
            )
        )
        return values(
            delay_risk.with_delay_features(
                history_df.where("vehicle = '1201'"), history_df
            ),
            "recent_at_stop",
        )

    too_recent_rows = [
        bus("10:31", vehicle_id="a"),
        bus("10:00", seen="10:31", vehicle_id="b"),
    ]
    assert compute_recent_at_stop(
        *too_recent_rows, bus("10:00", vehicle_id="c", collected_at=None)
    ) == [0]
    assert compute_recent_at_stop(bus("10:29", vehicle_id="a")) == [0.5]


def test_delay_risk_returns_default_probability_without_training_data(spark):
    holdout_only_df = visits.arrivals(
        create_raw_logs(spark, [bus("2024-03-06 10:00", route=None)])
    )
    assert values(
        delay_risk.holdout(holdout_only_df, SPLIT_DATE).predictions, "delay_probability"
    ) == [0.5]


def test_clusters_are_compact_and_numbered_by_descending_service_frequency(arrivals):
    clustered_df = service_profiles.cluster_profiles(
        service_profiles.build_profiles(headways.headways(arrivals))
    )
    clustered_pdf = clustered_df.toPandas()
    points = clustered_pdf[list(service_profiles.SHARE_COLUMNS)].to_numpy()
    centres = np.array(
        to_sorted_tuples(service_profiles.compute_cluster_centres(clustered_df))
    )[:, 2:]
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert (
        np.allclose(points.sum(axis=1), 1)
        and clustered_pdf.observation_count.min() >= 20
    )
    assert (
        len(centres) == 4
        and centres[0, 0] > centres[3, 0]
        and centres[0, 4] < centres[3, 4]
    )
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [0, 1, 4])
def test_each_distinct_profile_gets_own_cluster_even_if_rare(spark, kinds):
    rows = [
        tuple(float(band == kind) for band in range(5))
        for kind in range(kinds)
        for _ in range(1 if kind else 200)
    ]
    profiles_df = create_df(
        spark,
        rows,
        ", ".join(f"{name} double" for name in service_profiles.SHARE_COLUMNS),
    )
    assert values(
        service_profiles.cluster_profiles(profiles_df).distinct(), "cluster_id"
    ) == list(range(kinds))
