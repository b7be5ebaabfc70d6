"""Queries for the six data models, from staging to the two aggregates, and their data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.jobs import marts
from stopclock.modes import BUS, TRAIN
from stopclock.operators import staging, visits
from stopclock.operators.relational import union_all
from stopclock.plans import inputs
from stopclock.sources.dataset import Dataset
from stopclock.sources.store import MARTS


def stg_train_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Stage live, fault-free train predictions up to 90 minutes ahead, with the arrival hour and weekday."""
    return staging.stage_predictions(
        Dataset(spark, folder).table(TRAIN.raw_table), TRAIN
    )


def stg_bus_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage bus arrival predictions up to 90 minutes ahead, with the hour and weekday they were made."""
    return staging.stage_predictions(Dataset(spark, folder).table(BUS.raw_table), BUS)


def prediction_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return numbered visits per vehicle and stop, with their snapshot counts and time ranges."""
    return visits.summarise_visits(inputs.read_snapshots(spark, folder))


def arrival_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart with one arrival per vehicle visit to a stop."""
    return marts.build_arrival_history(
        inputs.create_empty_store(spark), inputs.read_logs(spark, folder)
    )


def headways(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of minutes between consecutive arrivals per route, destination and stop."""
    return marts.build_headways(
        inputs.create_empty_store(spark), inputs.arrivals(spark, folder)
    )


def headway_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of headway count, mean, 90th percentile and maximum per stop, hour and date."""
    return marts.build_headway_stats(
        inputs.create_empty_store(spark), inputs.headways(spark, folder)
    )
