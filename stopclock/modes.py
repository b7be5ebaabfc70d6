"""Transport mode definitions (train and bus) and a container for their raw logs, the input to most processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stopclock import schemas


@dataclass(frozen=True)
class Mode:
    """A transport mode's table names, raw schema and mapping from common fields to raw columns."""

    name: str
    responses_table: str
    raw_table: str
    staged_model: str
    schema: StructType = field(compare=False, repr=False)
    vehicle: str
    place: str
    stop_name: str
    destination: str
    reporting_time: str


TRAIN = Mode(
    name="train",
    responses_table="train_responses",
    raw_table="raw_train_arrivals",
    staged_model="stg_train_arrivals",
    schema=schemas.RAW_TRAIN,
    vehicle="run_number",
    place="station_id",
    stop_name="station_name",
    destination="dest_name",
    reporting_time="predicted_arrival",
)

# Buses are reported by route direction rather than headsign, and by the hour in which the prediction was made.
BUS = Mode(
    name="bus",
    responses_table="bus_responses",
    raw_table="raw_bus_predictions",
    staged_model="stg_bus_predictions",
    schema=schemas.RAW_BUS,
    vehicle="vehicle_id",
    place="stop_id",
    stop_name="stop_name",
    destination="route_direction",
    reporting_time="prediction_made_at",
)

MODES = (TRAIN, BUS)


class RawLogs(NamedTuple):
    """The raw predictions of both modes, as batch or streaming DataFrames."""

    train: DataFrame
    bus: DataFrame

    @classmethod
    def of(cls, loader: Callable[[Mode], DataFrame]) -> RawLogs:
        return cls(*map(loader, MODES))

    def items(self) -> Iterator[tuple[Mode, DataFrame]]:
        return zip(MODES, self, strict=True)

    def map(self, transform: Callable[[DataFrame, Mode], DataFrame]) -> RawLogs:
        return RawLogs(*(transform(df, mode) for mode, df in self.items()))

    def where(self, condition: Column) -> RawLogs:
        return RawLogs(*(df.where(condition) for df in self))

    def stack(self, transform: Callable[[DataFrame, Mode], DataFrame]) -> DataFrame:
        """Map both logs to a common schema with `transform` and union them, with `mode` as the first column."""
        train_df, bus_df = (
            transform(df, mode).select(lit(mode.name).alias("mode"), "*")
            for mode, df in self.items()
        )
        return train_df.unionByName(bus_df)
