"""Forecast mean headways from the seasonality of service by hour and day type."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col

from stopclock.analytics.regularity import day_type
from stopclock.functions import clock
from stopclock.models.holdout import HoldoutResult, compare_to_baseline
from stopclock.models.medians import MedianModel
from stopclock.operators.headways import SERIES_KEY
from stopclock.operators.relational import null_safe_join
from stopclock.sources.scratch import materialize

HOURLY_KEY = (*SERIES_KEY, "collected_date", "hour_of_day")
LEVELS = (
    (*SERIES_KEY, "day_type", "hour_of_day"),
    ("mode", "route", "day_type", "hour_of_day"),
    ("mode", "day_type", "hour_of_day"),
    ("mode",),
)
# Fallback forecast for a mode with no history.
DEFAULT_MINUTES = 15


def aggregate_hourly_headways(headways: DataFrame) -> DataFrame:
    """Compute the mean headway, `actual_minutes`, per series, date and hour."""
    dated_headways = headways.dropna(subset=["collected_date"])
    return dated_headways.groupBy(*HOURLY_KEY).agg(
        avg("headway_minutes").alias("actual_minutes")
    )


def fit(hourly_df: DataFrame) -> MedianModel:
    return MedianModel.fit(
        _with_features(hourly_df),
        "actual_minutes",
        LEVELS,
        min_examples=2,
        decimals=1,
        default=DEFAULT_MINUTES,
    )


def forecast(model: MedianModel, hourly_df: DataFrame) -> DataFrame:
    """Add `forecast_minutes` to rows that have the series key, `collected_date` and `hour_of_day`."""
    return model.predict(_with_features(hourly_df), "forecast_minutes").drop("day_type")


def holdout(headways: DataFrame, split_date: date) -> HoldoutResult:
    """Train on dates before `split_date` and evaluate on the rest. The baseline is the training mean per series."""
    hourly_df = materialize(aggregate_hourly_headways(headways))
    is_train = col("collected_date") < split_date
    train_df = hourly_df.where(is_train)
    predictions = forecast(fit(train_df), hourly_df.where(~is_train))

    series_means = train_df.groupBy(*SERIES_KEY).agg(
        avg("actual_minutes").alias("usual")
    )
    global_mean = train_df.agg(avg("actual_minutes")).scalar()
    eval_df = null_safe_join(predictions, series_means, SERIES_KEY, "left").withColumn(
        "usual", coalesce("usual", global_mean)
    )
    absolute_errors = (
        F.abs(col("actual_minutes") - col(estimate_col))
        for estimate_col in ("forecast_minutes", "usual")
    )
    return HoldoutResult(
        "headway forecast",
        predictions,
        compare_to_baseline(eval_df, "mean_absolute_error", *absolute_errors),
    )


def _with_features(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.withColumn(
        "day_type", day_type(clock.day_of_week("collected_date"))
    )
