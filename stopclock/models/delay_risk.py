"""Predict, half an hour ahead, the probability that an upcoming arrival will be flagged as delayed.

A logistic regression combines two kinds of features: historical delay rates for the hour and the route,
and recent delay rates for the same vehicle and for the same route at that stop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    sequence,
)

from stopclock.analytics.regularity import day_type
from stopclock.functions import clock
from stopclock.models.holdout import HoldoutResult, area_under_roc, compare_to_baseline
from stopclock.operators.relational import repartition_unless_skewed, union_all
from stopclock.sources.scratch import materialize

# Other arrivals contribute to recent features only if they were both due and collected at least this long before.
PREDICTION_LEAD_TIME = 30 * clock.MINUTE
# Lookback window for recent features, in periods of PREDICTION_LEAD_TIME.
RECENT_PERIODS = 2
# Pseudo-count that smooths each group's historical delay rate towards the overall rate.
PRIOR_EXAMPLES = 50

HISTORICAL_FEATURE_KEYS = {
    "usual_for_hour": ("day_type", "hour"),
    "usual_for_route": ("mode", "route"),
}
RECENT_FEATURE_KEYS = {
    "recent_on_vehicle": ("vehicle", "mode"),
    "recent_at_stop": ("stop_id", "route", "mode"),
}
FEATURES = (*HISTORICAL_FEATURE_KEYS, *RECENT_FEATURE_KEYS)

_OUTPUT_COLUMNS = (
    "mode",
    "vehicle",
    "stop_id",
    "predicted_arrival",
    "route",
    "is_delayed",
)


@dataclass(frozen=True)
class DelayRiskModel:
    """Logistic regression model of delay probability.

    `usual` holds a lookup table per historical feature. If `weights` is empty, the model always predicts the
    overall delay rate, `share`.
    """

    share: float
    usual: dict[str, DataFrame]
    intercept: float = 0.0
    weights: Sequence[float] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> DelayRiskModel:
        """Fit the model on labelled arrivals with features from `with_delay_features`."""
        total_count, delayed_count = train_df.agg(
            count("*"), count_if("is_delayed")
        ).first()
        base_rate = (delayed_count + 1) / (total_count + 2)
        if delayed_count in (0, total_count):
            return cls(base_rate, {})
        smoothed_rate = (count_if("is_delayed") + PRIOR_EXAMPLES * base_rate) / (
            count("*") + PRIOR_EXAMPLES
        )
        log_odds_ratio = _log_odds(smoothed_rate) - _log_odds(lit(base_rate))
        lookup_tables = {
            name: materialize(train_df.groupBy(*keys).agg(log_odds_ratio.alias(name)))
            for name, keys in HISTORICAL_FEATURE_KEYS.items()
        }

        # There are few distinct feature combinations, so train on those weighted by count instead of on every row.
        rounded_features = [F.round(name, 2).alias(name) for name in FEATURES]
        label = col("is_delayed").cast("double").alias("label")
        weighted_df = (
            _with_historical_features(train_df, lookup_tables)
            .groupBy(*rounded_features, label)
            .count()
        )
        assembled_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(materialize(weighted_df))
        lr_model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
            assembled_df
        )
        return cls(
            base_rate,
            lookup_tables,
            lr_model.intercept,
            lr_model.coefficients.toArray().tolist(),
        )

    def predict(self, arrivals: DataFrame) -> DataFrame:
        """Add `delay_probability` to arrivals with features from `with_delay_features`."""
        if not self.weights:
            return arrivals.withColumn("delay_probability", lit(self.share))
        terms = (
            col(name) * weight
            for name, weight in zip(FEATURES, self.weights, strict=True)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return _with_historical_features(arrivals, self.usual).withColumn(
            "delay_probability", probability
        )


def with_delay_features(
    upcoming_arrivals: DataFrame, past_arrivals: DataFrame
) -> DataFrame:
    """Add the hour, day type and recent delay rates from `past_arrivals` to each upcoming arrival."""
    features_df = upcoming_arrivals.withColumns(
        {
            "period": clock.period("predicted_arrival", PREDICTION_LEAD_TIME),
            "day_type": day_type(clock.day_of_week("predicted_arrival")),
            "hour": clock.hour_of_day("predicted_arrival"),
        }
    )
    observed_period = clock.period(
        greatest("predicted_arrival", "collected_at"), PREDICTION_LEAD_TIME
    ).alias("known_in")
    # Skip a full period so that every observation is at least the lead time old, which prevents leakage.
    target_periods = sequence(col("known_in") + 2, col("known_in") + 1 + RECENT_PERIODS)
    for name, keys in RECENT_FEATURE_KEYS.items():
        observations = past_arrivals.dropna(
            subset=["collected_at", "is_delayed", *keys]
        )
        combined_df = union_all(
            [
                features_df,
                observations.select(
                    *keys, observed_period, col("is_delayed").alias("was_delayed")
                ),
            ]
        )
        period_window = Window.partitionBy("period", *keys)
        delayed_count, total_count = (
            count_fn("was_delayed").over(period_window)
            for count_fn in (count_if, count)
        )
        features_df = (
            repartition_unless_skewed(
                combined_df, keys, "known_in", "period", judged_by=past_arrivals
            )
            .withColumn("period", explode(coalesce(target_periods, array("period"))))
            .withColumn(name, delayed_count / (total_count + 1))
            .where("known_in IS NULL")
            .drop("known_in", "was_delayed")
        )
    return features_df


def holdout(arrivals: DataFrame, split_date: date) -> HoldoutResult:
    """Train on arrivals before `split_date` and evaluate on the rest. The baseline is the training delay rate."""
    examples = materialize(
        with_delay_features(
            arrivals.select(*_OUTPUT_COLUMNS).dropna(subset=["is_delayed"]), arrivals
        )
    )
    is_train = clock.date_of("predicted_arrival") < split_date
    model = DelayRiskModel.fit(examples.where(is_train))
    predictions = model.predict(examples.where(~is_train)).select(
        *_OUTPUT_COLUMNS, "delay_probability"
    )
    label = col("is_delayed").cast("double")
    squared_errors = (
        (label - estimate) ** 2 for estimate in (col("delay_probability"), model.share)
    )
    scores = [
        area_under_roc(predictions, "delay_probability", "is_delayed"),
        compare_to_baseline(predictions, "mean_squared_error", *squared_errors),
    ]
    return HoldoutResult("delay risk", predictions, union_all(scores))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def _with_historical_features(
    df: DataFrame, lookup_tables: dict[str, DataFrame]
) -> DataFrame:
    """Join the historical features. Hours and routes unseen in training get 0, equivalent to the overall rate."""
    for name, keys in HISTORICAL_FEATURE_KEYS.items():
        df = df.join(lookup_tables[name], list(keys), "left")
    return df.fillna(0.0, list(HISTORICAL_FEATURE_KEYS))
