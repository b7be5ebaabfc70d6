"""Queries that run each streaming job over the input tables until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import staging
from stopclock.plans import inputs
from stopclock.sources.dataset import Dataset
from stopclock.streaming import closed_visits, live_marts, monitoring


def stream_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one arrival per vehicle visit, updated incrementally from the prediction streams."""
    store = inputs.create_empty_store(spark)
    live_marts.stream_visits(Dataset(spark, folder).raw_streams(), store)
    return store.mart("arrival_history").read()


def stream_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Return headways, updated incrementally from the prediction streams."""
    store = inputs.create_empty_store(spark)
    live_marts.stream_headways(Dataset(spark, folder).raw_streams(), store)
    return store.mart("headways").read()


def stream_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact on-time rates, updated incrementally from the prediction streams."""
    store = inputs.create_empty_store(spark)
    live_marts.stream_on_time(Dataset(spark, folder).raw_streams(), store)
    return store.mart("on_time_by_route_hour").read()


def stream_delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-minute windows in which many of a route's live predictions were flagged as delayed."""
    store = inputs.create_empty_store(spark)
    monitoring.stream_delay_alerts(Dataset(spark, folder).raw_streams(), store)
    return monitoring.alert_table(store).read()


def stream_vehicle_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest known next stop and delay flag for each vehicle."""
    store = inputs.create_empty_store(spark)
    monitoring.stream_vehicle_status(Dataset(spark, folder).raw_streams(), store)
    return monitoring.status_table(store).read()


def stream_closed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit's arrival, emitted once when the feeds advance past the visit or end."""
    store = inputs.create_empty_store(spark)
    closed_visits.stream_closed_visits(Dataset(spark, folder).raw_streams(), store)
    closed_visits.flush(store)
    return closed_visits.closed_visit_table(store).read()
