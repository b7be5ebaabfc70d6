"""A regression model that predicts the group median, falling back to coarser groups when data is sparse."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile

from stopclock.operators.relational import null_safe_join
from stopclock.sources.scratch import materialize


@dataclass(frozen=True)
class MedianModel:
    """Per-group medians of a target column, at grouping levels ordered from finest to coarsest.

    Each prediction uses the first level at which the row's group had enough training examples. The median
    minimises absolute error, and fitting takes a single pass over the training data.
    """

    levels: Sequence[Sequence[str]]
    medians: DataFrame
    default: float

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        target_col: str,
        levels: Sequence[Sequence[str]],
        *,
        min_examples: int,
        decimals: int,
        default: float,
    ) -> MedianModel:
        """Fit medians from a histogram of the target rounded to `decimals` places, so its range bounds memory use.

        `default` is the prediction when even the coarsest level has too few examples.
        """
        features = _get_feature_columns(levels)
        histogram_df = training_df.groupBy(
            *features, F.round(target_col, decimals).alias("value")
        ).count()
        medians_df = histogram_df.groupingSets(levels, *features).agg(
            F.grouping_id().alias("level"),
            F.sum("count").alias("examples"),
            percentile("value", 0.5, col("count")).alias("median"),
        )
        return cls(
            levels,
            materialize(medians_df.where(col("examples") >= min_examples)),
            default,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Predictions are never null."""
        features = _get_feature_columns(self.levels)
        median_cols = [f"_median_{index}" for index in range(len(self.levels))]
        for keys, median_col in zip(self.levels, median_cols, strict=True):
            # Spark's grouping id sets one bit for each feature excluded from the grouping set.
            grouping_id = sum(
                1 << bit
                for bit, feature in enumerate(reversed(features))
                if feature not in keys
            )
            level_df = self.medians.where(col("level") == grouping_id).select(
                *keys, col("median").alias(median_col)
            )
            df = null_safe_join(df, level_df, keys, "left")
        return df.withColumn(
            output_col, coalesce(*median_cols, lit(float(self.default)))
        ).drop(*median_cols)


def _get_feature_columns(levels: Sequence[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(feature for keys in levels for feature in keys))
