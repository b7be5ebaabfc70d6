"""Correct early predictions towards the final arrival time reported by the feed.

The feeds underestimate arrival times by a few seconds per minute of prediction horizon, and by more during rush
hours and for vehicles that are already delayed. The model learns this drift.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, median

from stopclock.analytics.feed_health import compute_prediction_errors
from stopclock.analytics.regularity import day_type
from stopclock.functions import clock
from stopclock.functions.arithmetic import integer_divide
from stopclock.models.holdout import HoldoutResult, compare_to_baseline
from stopclock.models.medians import MedianModel
from stopclock.sources.scratch import materialize

# Within one polling interval of the arrival, drift varies by the minute; at longer horizons it is stable.
NEAR_MINUTES = 10

LEVELS = (
    ("nearness", "is_delayed", "day_type", "hour_of_day", "mode", "horizon"),
    ("nearness", "is_delayed", "day_type", "hour_of_day"),
    ("nearness", "is_delayed"),
    ("nearness",),
    ("mode",),
)


def fit(train_df: DataFrame) -> MedianModel:
    """Fit a median drift model on the output of `feed_health.compute_prediction_errors`."""
    drift_df = _with_features(train_df).withColumn(
        "drift", col("error_seconds") / col("minutes_ahead")
    )
    return MedianModel.fit(
        drift_df, "drift", LEVELS, min_examples=20, decimals=1, default=0
    )


def predict_corrections(model: MedianModel, snapshots: DataFrame) -> DataFrame:
    """Add `correction_seconds`, an estimate of how early each prediction is. Snapshots must have time dimensions."""
    correction = (col("drift") * col("minutes_ahead")).alias("correction_seconds")
    return model.predict(_with_features(snapshots), "drift").select(
        *snapshots.columns, correction
    )


def evaluate_holdout(snapshots: DataFrame, split_date: date) -> HoldoutResult:
    """Train on stop visits before `split_date` and evaluate on the rest. The baseline is the median training error."""
    examples = materialize(
        compute_prediction_errors(snapshots).drop(
            "route", "stop_name", "destination", "collected_at"
        )
    )
    is_train = clock.date_of("final_arrival") < split_date
    train_df = examples.where(is_train)
    predictions = predict_corrections(fit(train_df), examples.where(~is_train)).select(
        "mode",
        "vehicle",
        "stop_id",
        "prediction_made_at",
        "predicted_arrival",
        "error_seconds",
        "correction_seconds",
    )
    median_error = train_df.agg(median(F.round("error_seconds"))).scalar()
    absolute_errors = (
        F.abs(col("error_seconds") - estimate)
        for estimate in (col("correction_seconds"), col("usual"))
    )
    scores = compare_to_baseline(
        predictions.withColumn("usual", median_error),
        "mean_absolute_error",
        *absolute_errors
    )
    return HoldoutResult("arrival correction", predictions, scores)


def _with_features(snapshots: DataFrame) -> DataFrame:
    features = {
        "minutes_ahead": greatest("minutes_away", lit(1)),
        "nearness": least("minutes_away", lit(NEAR_MINUTES + 1)),
        "horizon": integer_divide("minutes_away", 5),
        "day_type": day_type(),
    }
    return snapshots.withColumns(features)
