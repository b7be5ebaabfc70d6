"""Geospatial stop analytics: nearby stops, transfer complexes and transfer wait times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from stopclock.analytics.timetable import parse_coordinates
from stopclock.functions import clock, geo
from stopclock.modes import BUS, TRAIN, Mode
from stopclock.operators.graphs import connected_components
from stopclock.operators.proximity import join_within_distance, build_spanning_edges
from stopclock.operators.relational import skew_aware_join, repartition_for_parallelism
from stopclock.operators.sequences import as_of_join
from stopclock.sources.scratch import materialize

MAX_WALK_MILES = 0.5
COMPLEX_LINK_MILES = 0.15
# A bus counts as a connection if it arrives between 3 and 60 minutes after the train.
TRANSFER_WINDOW = (3 * clock.MINUTE, 60 * clock.MINUTE)


def get_geolocated_stops(stops: DataFrame) -> DataFrame:
    """Filter to stops with valid coordinates and add a `point` column."""
    latitude, longitude = parse_coordinates()
    return stops.where(latitude.isNotNull() & longitude.isNotNull()).withColumn(
        "point", geo.point(latitude, longitude)
    )


def find_stops_near_stations(
    stops: DataFrame, max_miles: float = MAX_WALK_MILES
) -> DataFrame:
    """Pair each station with every street stop within `max_miles`."""
    points = get_geolocated_stops(stops)
    stations = points.where("location_type = '1'").selectExpr(
        "stop_id AS station_id", "point"
    )
    street_stops = points.where(
        "coalesce(location_type, '0') = '0' AND parent_station IS NULL"
    )
    return join_within_distance(
        stations, street_stops.select("stop_id", "stop_name", "point"), max_miles
    )


def assign_complex_ids(
    stops: DataFrame, max_miles: float = COMPLEX_LINK_MILES
) -> DataFrame:
    """Map each `stop_id` to a `complex_id`: the smallest id connected to it by walk or parent-station edges."""
    nodes = stops.withColumnRenamed("stop_id", "node")
    walk_edges = build_spanning_edges(
        get_geolocated_stops(nodes).select("node", "point"), max_miles
    )
    parent_edges = nodes.selectExpr("node AS a", "parent_station AS b")
    valid_parent_edges = parent_edges.join(
        nodes.selectExpr("node AS b"), "b", "left_semi"
    )
    return materialize(
        connected_components(nodes, walk_edges.unionByName(valid_parent_edges)).toDF(
            "stop_id", "complex_id"
        )
    )


def build_stop_complexes(
    stops: DataFrame, max_miles: float = COMPLEX_LINK_MILES
) -> DataFrame:
    """Return each stop with its transfer complex and the number of stops in that complex."""
    members = assign_complex_ids(stops, max_miles)
    sizes = members.groupBy("complex_id").agg(count("*").alias("complex_size"))
    return skew_aware_join(members, sizes, ["complex_id"]).select(
        "stop_id", "complex_id", "complex_size"
    )


def compute_transfer_waits(
    arrivals: DataFrame, stops: DataFrame, max_miles: float = MAX_WALK_MILES
) -> DataFrame:
    """Aggregate the waits from a train to the next bus, per pair of train and bus stops within `max_miles`."""

    def count_arrivals(mode: Mode) -> DataFrame:
        mode_arrivals = arrivals.where(col("mode") == mode.name)
        return mode_arrivals.groupBy(
            col("stop_id").alias(f"{mode.name}_stop_id"), "predicted_arrival"
        ).count()

    def get_served_stops(mode: Mode) -> DataFrame:
        stop_ids = arrivals.where(col("mode") == mode.name).select("stop_id").distinct()
        points = get_geolocated_stops(stops).join(stop_ids, "stop_id", "left_semi")
        return points.select(col("stop_id").alias(f"{mode.name}_stop_id"), "point")

    min_wait, max_wait = TRANSFER_WINDOW
    trains = repartition_for_parallelism(
        count_arrivals(TRAIN), "train_stop_id", "predicted_arrival"
    )
    candidates = trains.join(
        join_within_distance(get_served_stops(TRAIN), get_served_stops(BUS), max_miles),
        "train_stop_id",
    )
    earliest_boarding = clock.add_micros("predicted_arrival", min_wait)
    buses = count_arrivals(BUS).drop("count")
    with_next_bus = as_of_join(
        candidates,
        buses,
        ["bus_stop_id"],
        earliest_boarding,
        "predicted_arrival",
        ahead=max_wait - min_wait,
    )
    wait_seconds = clock.elapsed_seconds("predicted_arrival", "later.predicted_arrival")
    connection_count = F.sum(when(col("later").isNotNull(), col("count")))
    return with_next_bus.groupBy("train_stop_id", "bus_stop_id").agg(
        F.sum("count").alias("train_arrivals"),
        zeroifnull(connection_count).alias("connections"),
        (F.sum(wait_seconds * col("count")) / connection_count / 60).alias(
            "avg_wait_minutes"
        ),
        (F.max(wait_seconds) / 60).alias("max_wait_minutes"),
    )
