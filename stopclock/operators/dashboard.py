"""Queries for the headway dashboard, using only the `headway_stats` mart.

Panels aggregate the mart's rounded values, weighted by observation count. Their 90th percentile is therefore a
mean of percentiles; use `analytics.regularity.compute_headway_percentiles` for the true value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    dense_rank,
    get,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from stopclock.functions import labels
from stopclock.functions.arithmetic import (
    rounded_ratio,
    rounded_ratio_half_even,
    to_tenths,
)
from stopclock.operators.relational import nulls_last, union_all
from stopclock.sources.scratch import materialize

# User-facing filter options, mapped to lookback days and days of the week respectively.
TIME_WINDOWS = {"all_time": None, "last_7_days": 7, "last_30_days": 30}
DAY_TYPES = {"all_days": (), "weekdays": (1, 2, 3, 4, 5), "weekends": (0, 6)}

MEASURES = (
    "observation_count",
    "avg_headway_minutes",
    "p90_headway_minutes",
    "max_headway_minutes",
)
DIRECTION_KEY = ("mode", "route", "destination")
SELECTION_KEY = (*DIRECTION_KEY, "stop_name")


@dataclass(frozen=True)
class Selection:
    """One entry of the stop catalog."""

    mode: str
    route: str
    destination: str
    stop_name: str | None


@dataclass(frozen=True)
class Filters:
    """Row filters for the mart. Time windows have no upper bound, and an empty `days_of_week` matches every day."""

    time_window: str = "all_time"
    day_type: str = "all_days"
    as_of: date = field(default_factory=date.today)
    days_of_week: Sequence[int] = ()
    hours: tuple[int, int] = (0, 23)

    def __post_init__(self) -> None:
        for choice, valid_choices in (
            (self.time_window, TIME_WINDOWS),
            (self.day_type, DAY_TYPES),
        ):
            if choice not in valid_choices:
                raise ValueError(
                    f"{choice!r} is not one of {', '.join(valid_choices)}."
                )

    def condition(self) -> Column:
        predicate = col("hour_of_day").between(*self.hours)
        for days in (DAY_TYPES[self.day_type], self.days_of_week):
            if days:
                predicate &= col("day_of_week").isin(*days)
        if lookback_days := TIME_WINDOWS[self.time_window]:
            predicate &= col("collected_date") >= self.as_of - timedelta(
                days=lookback_days
            )
        return predicate


def mode_catalog(stats_df: DataFrame) -> DataFrame:
    """Return the modes that have data, with their labels and alphabetical positions."""
    modes_df = stats_df.agg(sort_array(collect_set("mode")).alias("modes"))
    return modes_df.select(posexplode("modes").alias("index", "mode")).select(
        "mode",
        labels.mode_label("mode").alias("mode_label"),
        (col("index") + 1).cast("long").alias("mode_position"),
    )


def route_catalog(stats_df: DataFrame) -> DataFrame:
    """Return the routes of each mode, with their labels and positions in natural sort order."""
    routes_df = materialize(stats_df.select("mode", "route").dropna().distinct())
    route_window = Window.partitionBy("mode").orderBy(
        *labels.natural_sort_keys("route_label"), "route"
    )
    ranked_df = routes_df.withColumn(
        "route_label", labels.route_label("route")
    ).withColumn("route_position", row_number().over(route_window).cast("long"))
    return mode_catalog(routes_df).join(ranked_df, "mode")


def destination_catalog(stats_df: DataFrame) -> DataFrame:
    """Return the destinations of each route, with their alphabetical positions."""
    directions_df = stats_df.select(*DIRECTION_KEY).dropna().distinct()
    return directions_df.withColumn("destination_position", _destination_position())


def stop_catalog(stats_df: DataFrame) -> DataFrame:
    """Return the stop names for each route and destination, with the stop ids that share each name.

    Window functions run after aggregation, so a window partition holds at most one route's stops.
    """
    stops_df = (
        stats_df.dropna(subset=list(DIRECTION_KEY))
        .groupBy(*SELECTION_KEY)
        .agg(sort_array(collect_set("stop_id")).alias("ids"))
    )
    stop_window = Window.partitionBy(*DIRECTION_KEY).orderBy(*nulls_last("stop_name"))
    return stops_df.select(
        *SELECTION_KEY,
        _destination_position().alias("destination_position"),
        row_number().over(stop_window).cast("long").alias("stop_position"),
        array_join("ids", ",").alias("stop_ids"),
        size("ids").cast("long").alias("stop_count"),
    )


def get_stats_for_all_selections(stats_df: DataFrame, filters: Filters) -> DataFrame:
    """Return the filtered mart rows for every selection, labelled with the selection's stop name.

    A selection includes all rows for its stop ids, so a renamed stop's rows appear under each of its names.
    """
    join_keys = [*DIRECTION_KEY, "stop_id"]
    stop_names_df = stats_df.select(*join_keys, "stop_name").distinct()
    return (
        stats_df.where(filters.condition())
        .drop("stop_name")
        .join(stop_names_df, join_keys)
    )


def get_stats_for_selection(stats_df: DataFrame, selection: Selection) -> DataFrame:
    """Return the mart rows for a single selection."""
    direction_df = stats_df
    for column in DIRECTION_KEY:
        direction_df = direction_df.where(col(column) == getattr(selection, column))
    stop_ids_df = direction_df.where(
        col("stop_name").eqNullSafe(selection.stop_name)
    ).select("stop_id")
    return direction_df.join(stop_ids_df.distinct(), "stop_id", "left_semi")


def heatmap(stats_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the measures by day of week and hour."""
    return stats_df.groupBy(*keys, "day_of_week", "day_name", "hour_of_day").agg(
        *_measure_aggregates(rounded_ratio)
    )


def trend(stats_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the measures by collection date."""
    return stats_df.groupBy(*keys, "collected_date").agg(
        *_measure_aggregates(rounded_ratio)
    )


def summary(heatmap_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll a heatmap up into summary measures. With no cells, the count is 0 and the other measures are null."""
    return (
        heatmap_df.groupBy(*keys)
        .agg(*_measure_aggregates(rounded_ratio_half_even))
        .fillna({"observation_count": 0})
    )


def summarise_all_selections(stats_df: DataFrame, filters: Filters) -> DataFrame:
    """Return one summary per stop catalog entry, including entries with no rows matching the filters."""
    heatmap_df = heatmap(get_stats_for_all_selections(stats_df, filters), SELECTION_KEY)
    selections_df = (
        stats_df.select(*SELECTION_KEY).dropna(subset=list(DIRECTION_KEY)).distinct()
    )
    return summary(union_all([heatmap_df, selections_df]), SELECTION_KEY)


def pivot_heatmap(
    heatmap_df: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = MEASURES
) -> DataFrame:
    """Pivot a heatmap to one column per hour and one row per metric and day of week present, numbered from Monday."""
    hour_cols = [f"h{hour:02d}" for hour in range(24)]
    hour_entry = struct(
        "hour_of_day", array(*(col(metric).cast("double") for metric in metrics))
    )
    days_df = heatmap_df.groupBy(*keys, "day_of_week", "day_name").agg(
        map_from_entries(collect_list(hour_entry)).alias("by_hour")
    )
    exploded_df = days_df.select(
        "*", posexplode(lit(list(metrics))).alias("index", "metric")
    )
    day_window = Window.partitionBy(*keys, "metric").orderBy(
        (col("day_of_week") + 6) % 7
    )
    return exploded_df.select(
        *keys,
        "metric",
        "day_name",
        row_number().over(day_window).cast("long").alias("day_position"),
        *(
            get(col("by_hour")[hour], "index").alias(name)
            for hour, name in enumerate(hour_cols)
        ),
    )


def build_panels(
    stats_df: DataFrame, selection: Selection, filters: Filters
) -> DataFrame:
    """Union a selection's heatmap, summary and trend, labelled by `panel` and numbered within each by `position`.

    The `days_of_week` and `hours` filters apply only to the trend.
    """
    selection_df = get_stats_for_selection(stats_df, selection)
    heatmap_df = heatmap(
        selection_df.where(replace(filters, days_of_week=(), hours=(0, 23)).condition())
    )
    panels = {
        "heatmap": heatmap_df,
        "summary": summary(heatmap_df),
        "trend": trend(selection_df.where(filters.condition())),
    }
    axis_cols = ("day_of_week", "hour_of_day", "collected_date")
    position = row_number().over(
        Window.partitionBy("panel").orderBy(*nulls_last(*axis_cols))
    )
    combined_df = union_all(
        panel_df.withColumn("panel", lit(name)) for name, panel_df in panels.items()
    )
    return combined_df.select(
        "panel", position.cast("long").alias("position"), *axis_cols, *MEASURES
    )


def _destination_position() -> Column:
    return (
        dense_rank()
        .over(Window.partitionBy("mode", "route").orderBy("destination"))
        .cast("long")
    )


def _measure_aggregates(
    divide_and_round: Callable[[Column, Column], Column],
) -> list[Column]:
    count = col("observation_count")
    weighted_means = [
        divide_and_round(F.sum(to_tenths(name) * count), 10 * F.sum(count)).alias(name)
        for name in ("avg_headway_minutes", "p90_headway_minutes")
    ]
    max_headway = F.max("max_headway_minutes").alias("max_headway_minutes")
    return [F.sum(count).alias("observation_count"), *weighted_means, max_headway]
