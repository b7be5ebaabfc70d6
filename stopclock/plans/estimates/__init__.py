"""Estimates: approximate queries over mergeable summaries, and models evaluated on a holdout period."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stopclock.analytics import summaries
from stopclock.jobs.summaries import add_to_fleet_summaries, add_to_headway_summaries
from stopclock.models import arrival_correction, delay_risk, service_profiles
from stopclock.models import headway_forecast as forecasting
from stopclock.models.holdout import HoldoutResult
from stopclock.operators.headways import repartition_by_series, headways
from stopclock.operators.relational import union_all
from stopclock.plans import inputs

logger = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on the rest.
SPLIT_DATE = date(2024, 3, 5)


def approx_headway_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate headway percentiles per route and hour by merging stored daily histograms."""
    histograms = add_to_headway_summaries(
        inputs.create_empty_store(spark), inputs.read_logs(spark, folder)
    )
    return summaries.percentiles_from_summaries(histograms)


def approx_fleet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and overall distinct vehicle and stop counts per route from stored daily sketches."""
    sketches = add_to_fleet_summaries(
        inputs.create_empty_store(spark), inputs.read_logs(spark, folder)
    )
    return summaries.fleet_counts_from_summaries(sketches)


def approx_delay_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find route and stop pairs that account for at least 0.1% of a mode's delayed predictions."""
    return summaries.find_delay_hotspots(inputs.read_snapshots(spark, folder))


def arrival_correction_model(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return the holdout period's early predictions with their actual errors and learned corrections."""
    return _report_holdout(_evaluate_arrival_correction(spark, folder, split))


def delay_risk_model(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return the holdout period's arrivals with their predicted probability of being flagged as delayed."""
    return _report_holdout(_evaluate_delay_risk(spark, folder, split))


def headway_forecast(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return the holdout period's actual and forecast mean headways per stop, date and hour."""
    return _report_holdout(_evaluate_headway_forecast(spark, folder, split))


def model_scores(
    spark: SparkSession, folder: str, split: date = SPLIT_DATE
) -> DataFrame:
    """Return holdout scores for the three predictive models and their baselines."""
    shared_cols = ("route", "destination", "stop_name", "is_delayed", "collected_at")
    arrivals_df = inputs.materialize_arrivals(
        spark, folder, *shared_cols, "hour_of_day", "day_of_week", "day_name"
    )
    holdouts = [
        _evaluate_arrival_correction(spark, folder, split),
        delay_risk.holdout(arrivals_df, split),
        forecasting.holdout(headways(repartition_by_series(arrivals_df)), split),
    ]
    return union_all(
        holdout.scores.select(lit(holdout.name).alias("task"), "*")
        for holdout in holdouts
    )


def service_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stops into four service profiles by headway distribution."""
    clustered_df = service_profiles.cluster_profiles(
        service_profiles.build_profiles(inputs.headways(spark, folder))
    )
    for centre in service_profiles.compute_cluster_centres(clustered_df).collect():
        logger.info("Service profile: %s", centre.asDict())
    return clustered_df


def _evaluate_arrival_correction(
    spark: SparkSession, folder: str, split: date
) -> HoldoutResult:
    return arrival_correction.evaluate_holdout(
        inputs.read_snapshots(spark, folder), split
    )


def _evaluate_delay_risk(
    spark: SparkSession, folder: str, split: date
) -> HoldoutResult:
    return delay_risk.holdout(
        inputs.materialize_arrivals(
            spark, folder, "route", "is_delayed", "collected_at"
        ),
        split,
    )


def _evaluate_headway_forecast(
    spark: SparkSession, folder: str, split: date
) -> HoldoutResult:
    return forecasting.holdout(inputs.headways(spark, folder), split)


def _report_holdout(holdout: HoldoutResult) -> DataFrame:
    holdout.report()
    return holdout.predictions
