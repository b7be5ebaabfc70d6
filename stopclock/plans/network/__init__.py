"""Network queries: stop proximity, transfers, reachability and centrality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stopclock.analytics import network, places
from stopclock.plans import inputs
from stopclock.sources.dataset import Dataset

# Default journey origin and departure time: the main hub on a weekday morning.
HUB_STOP = "1000"
DEPARTURE = datetime(2024, 3, 5, 7)


def stops_near_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find all street stops within half a mile of each station."""
    return places.find_stops_near_stations(_read_stops(spark, folder))


def transfer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute train-to-bus transfer wait times for each stop within walking distance."""
    return places.compute_transfer_waits(
        inputs.materialize_arrivals(spark, folder), _read_stops(spark, folder)
    )


def stop_complexes(spark: SparkSession, folder: str) -> DataFrame:
    """Group stops into transfer complexes: connected components linked by short walks or shared stations."""
    return places.build_stop_complexes(_read_stops(spark, folder))


def fewest_rides(spark: SparkSession, folder: str, origin: str = HUB_STOP) -> DataFrame:
    """Compute the minimum number of rides from the origin to each stop."""
    return network.compute_min_rides(inputs.timetable(spark, folder), origin)


def earliest_arrival(
    spark: SparkSession,
    folder: str,
    origin: str = HUB_STOP,
    departure_time: datetime = DEPARTURE,
) -> DataFrame:
    """Compute the earliest scheduled arrival time from the origin to each stop."""
    return network.compute_earliest_arrivals(
        inputs.timetable(spark, folder), origin, departure_time
    )


def stop_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank transfer complexes by PageRank centrality in the scheduled network."""
    return network.compute_stop_pagerank(inputs.timetable(spark, folder))


def _read_stops(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table("gtfs_stops")
