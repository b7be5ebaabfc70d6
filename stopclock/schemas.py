"""Explicit schemas for the input tables and the stored marts.

Identifiers are strings even when they look numeric, because leading zeros are significant. Timestamps are
the transit operator's local wall-clock times, without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()


def schema(*string_columns: str, **typed_columns: DataType) -> StructType:
    """Build a schema of nullable columns, with the string columns first and the typed columns after them."""
    columns = dict.fromkeys(string_columns, STRING) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RESPONSES = schema(response_id=LONG, payload=STRING, collected_at=TIMESTAMP)

RAW_TRAIN = schema(
    "run_number",
    "route",
    "stop_id",
    "station_id",
    "station_name",
    "stop_desc",
    "dest_station_id",
    "dest_name",
    "direction",
    predicted_arrival=TIMESTAMP,
    prediction_made_at=TIMESTAMP,
    is_delayed=BOOLEAN,
    is_scheduled=BOOLEAN,
    is_fault=BOOLEAN,
    heading=IntegerType(),
    collected_at=TIMESTAMP,
)

RAW_BUS = schema(
    "vehicle_id",
    "route",
    "route_direction",
    "stop_id",
    "stop_name",
    "destination",
    predicted_arrival=TIMESTAMP,
    prediction_made_at=TIMESTAMP,
    is_delayed=BOOLEAN,
    prediction_type=STRING,
    collected_at=TIMESTAMP,
)

WEEKDAY_COLUMNS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

INPUT_SCHEMAS = {
    "raw_train_arrivals": RAW_TRAIN,
    "raw_bus_predictions": RAW_BUS,
    "train_responses": RESPONSES,
    "bus_responses": RESPONSES,
    "tracked_stops": schema("place_id", "mode", "note"),
    "gtfs_stops": schema(
        "stop_id",
        "stop_name",
        "stop_desc",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
        "wheelchair_boarding",
    ),
    "gtfs_trips": schema(
        "trip_id", "route_id", "service_id", "direction_id", "block_id", "trip_headsign"
    ),
    "gtfs_stop_times": schema(
        "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"
    ),
    "gtfs_routes": schema(
        "route_id", "route_short_name", "route_long_name", "route_type", "route_color"
    ),
    "gtfs_calendar": schema("service_id", *WEEKDAY_COLUMNS, "start_date", "end_date"),
    "gtfs_calendar_dates": schema("service_id", "date", "exception_type"),
    "gtfs_archives": schema(
        archive_id=LONG, feed_name=STRING, fetched_at=TIMESTAMP, zip_bytes=BinaryType()
    ),
}

ARRIVAL_HISTORY = schema(
    "mode",
    "run_number",
    "vehicle_id",
    "route",
    "stop_name",
    "stop_id",
    "destination",
    predicted_arrival=TIMESTAMP,
    prediction_made_at=TIMESTAMP,
    collected_at=TIMESTAMP,
    is_delayed=BOOLEAN,
    hour_of_day=LONG,
    day_of_week=LONG,
    day_name=STRING,
    minutes_away=LONG,
)

HEADWAYS = schema(
    "mode",
    "route",
    "stop_id",
    "stop_name",
    "destination",
    predicted_arrival=TIMESTAMP,
    collected_at=TIMESTAMP,
    collected_date=DATE,
    hour_of_day=LONG,
    day_of_week=LONG,
    day_name=STRING,
    headway_minutes=LONG,
)

HEADWAY_STATS = schema(
    "mode",
    "route",
    "stop_id",
    "stop_name",
    "destination",
    hour_of_day=LONG,
    day_of_week=LONG,
    day_name=STRING,
    collected_date=DATE,
    observation_count=LONG,
    avg_headway_minutes=DOUBLE,
    p90_headway_minutes=DOUBLE,
    max_headway_minutes=LONG,
)

ON_TIME = schema(
    "mode",
    "route",
    hour_of_day=LONG,
    day_of_week=LONG,
    day_name=STRING,
    observation_count=LONG,
    on_time_count=LONG,
    pct_on_time=DOUBLE,
    pct_delayed=DOUBLE,
    max_collected_at=TIMESTAMP,
)
