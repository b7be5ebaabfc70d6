"""Graph analytics on the scheduled network: reachability, travel times and centrality.

A ride connects a stop to every later stop on the same trip. These edges are never materialized; each search
iteration joins stops to the trips that can be boarded there, then joins those trips to their downstream stops.
"""

from datetime import datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from stopclock.analytics.places import assign_complex_ids
from stopclock.analytics.timetable import (
    get_daily_stop_times,
    expand_service_calendar,
    sequence_bucket,
    get_valid_stop_times,
)
from stopclock.functions import clock
from stopclock.operators.pagerank import pagerank
from stopclock.operators.relational import skew_aware_join, union_all
from stopclock.operators.sequences import with_global_row_number
from stopclock.session import run_concurrently
from stopclock.sources.dataset import Timetable
from stopclock.sources.scratch import materialize, release

# Assumed walking time between any two stops in the same complex.
WALK_SECONDS = 300


def compute_min_rides(timetable: Timetable, origin: str) -> DataFrame:
    """Compute the fewest rides from `origin` to each stop, null if unreachable. Walks within a complex are free."""
    complexes = assign_complex_ids(timetable.stops)
    trip_complexes = materialize(
        get_valid_stop_times(timetable)
        .join(complexes, "stop_id")
        .groupBy("trip_id", "complex_id")
        .agg(
            F.min("stop_sequence").alias("first_call"),
            F.max("stop_sequence").alias("last_call"),
        )
    )
    visited = frontier = complexes.where(col("stop_id") == origin).selectExpr(
        "complex_id", "0L AS rides"
    )
    ride_count = 0
    while not frontier.isEmpty():
        ride_count += 1
        boardable = trip_complexes.join(frontier, "complex_id", "left_semi")
        boardings = boardable.groupBy("trip_id").agg(
            F.min("first_call").alias("boarded")
        )
        downstream = (
            skew_aware_join(trip_complexes, boardings, ["trip_id"])
            .where("last_call > boarded")
            .select("complex_id")
            .distinct()
        )
        frontier = materialize(downstream.join(visited, "complex_id", "left_anti"))
        visited = visited.union(frontier.select("complex_id", lit(ride_count)))
    release(trip_complexes)
    return complexes.join(visited, "complex_id", "left").select("stop_id", "rides")


def compute_earliest_arrivals(
    timetable: Timetable, origin: str, start: datetime
) -> DataFrame:
    """Compute the earliest arrival at each stop when leaving `origin` at `start`, using that date's trips.

    Each iteration adds one ride and one walk, starting from the stops that improved in the previous iteration.
    """
    midnight = datetime.combine(start.date(), time.min)
    start_seconds = (start - midnight).seconds
    active_services = expand_service_calendar(timetable).where(
        col("service_date") == start.date()
    )
    upcoming = (
        get_daily_stop_times(timetable)
        .where(col("seconds") >= start_seconds)
        .join(active_services, "service_id", "left_semi")
    )
    projected = upcoming.select("trip_id", "stop_sequence", "stop_id", "seconds")
    complexes, stop_times = run_concurrently(
        timetable.stops.sparkSession,
        [lambda: assign_complex_ids(timetable.stops), lambda: materialize(projected)],
    )

    origin_arrival = complexes.where(col("stop_id") == origin).select(
        "stop_id", lit(start_seconds).cast("long").alias("at")
    )
    best_times = _relax_arrival_times(
        origin_arrival.limit(0), origin_arrival, complexes
    )
    while not (frontier := best_times.where("improved")).isEmpty():
        previous_times = best_times
        best_times = _relax_arrival_times(
            best_times, _expand_frontier(frontier, stop_times), complexes
        )
        release(previous_times)
    release(stop_times)
    return complexes.join(best_times, "stop_id", "left").select(
        "stop_id",
        clock.add_micros(
            clock.timestamp_ntz_literal(midnight), col("at") * clock.SECOND
        ).alias("earliest_at"),
        (col("at") - start_seconds).alias("travel_seconds"),
    )


def compute_stop_pagerank(timetable: Timetable) -> DataFrame:
    """Count each complex's scheduled departures to other complexes and compute its departure-weighted PageRank."""
    order_cols = ["trip_id", "stop_sequence", "stop_id"]
    complexes, numbered = run_concurrently(
        timetable.stops.sparkSession,
        [
            lambda: assign_complex_ids(timetable.stops),
            lambda: with_global_row_number(
                get_valid_stop_times(timetable).select(order_cols).distinct(),
                order_cols,
            ),
        ],
    )
    # Self-join on consecutive global row numbers so that even a very long trip is distributed across the cluster.
    stop_times = numbered.join(complexes, "stop_id")
    next_stops = stop_times.selectExpr(
        "position - 1 AS position", "trip_id", "complex_id AS target"
    )
    hops = stop_times.withColumnRenamed("complex_id", "source").join(
        next_stops, ["position", "trip_id"]
    )
    edges = materialize(
        hops.where("source <> target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    scores = pagerank(
        complexes.where("stop_id = complex_id").selectExpr("complex_id AS node"), edges
    )
    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return scores.join(departures, "node", "left").select(
        col("node").alias("complex_id"),
        zeroifnull("departures").alias("departures"),
        "score",
    )


def _expand_frontier(frontier: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Return the earliest arrival time (`at`) for each stop reachable from the frontier in one ride."""
    boardings = (
        stop_times.join(frontier, "stop_id")
        .where("seconds >= at")
        .groupBy("trip_id", col("stop_sequence").alias("boarded"))
        .agg(F.min("seconds").alias("boarded_at"))
    )
    # Boarding further along a trip only helps if its stop times decrease, so most trips are pruned to one row.
    bucket_window = Window.partitionBy("trip_id", sequence_bucket("boarded"))
    preceding_window = bucket_window.orderBy("boarded").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pruned_boardings = boardings.withColumn(
        "best_before", F.min("boarded_at").over(preceding_window)
    ).where("best_before IS NULL OR boarded_at < best_before")
    downstream = skew_aware_join(stop_times, pruned_boardings, ["trip_id"]).where(
        "stop_sequence > boarded AND seconds >= boarded_at"
    )
    # Filter nulls explicitly: Spark would infer this for only one of the two consumers and compute the join twice.
    return (
        downstream.where("stop_id IS NOT NULL")
        .groupBy("stop_id")
        .agg(F.min("seconds").alias("at"))
    )


def _relax_arrival_times(
    best_times: DataFrame, new_arrivals: DataFrame, complexes: DataFrame
) -> DataFrame:
    """Merge new arrivals and their walking transfers into the best known times, flagging stops that `improved`."""
    transfer_times = (
        new_arrivals.join(complexes, "stop_id")
        .groupBy("complex_id")
        .agg((F.min("at") + WALK_SECONDS).alias("at"))
    )
    walk_arrivals = skew_aware_join(complexes, transfer_times, ["complex_id"]).select(
        "stop_id", "at"
    )
    candidates = union_all(
        [
            best_times.selectExpr("stop_id", "at", "at AS before"),
            new_arrivals,
            walk_arrivals,
        ]
    )
    improved = ~F.min("at").eqNullSafe(F.min("before"))
    return materialize(
        candidates.groupBy("stop_id").agg(
            F.min("at").alias("at"), improved.alias("improved")
        )
    )
