"""Evaluate a model on a holdout period that follows its training period."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, floor, lit, try_divide

from stopclock.operators.sequences import with_running_aggregate

logger = logging.getLogger(__name__)

# Number of buckets used to rank probabilities in parallel.
ROC_BLOCKS = 10_000


@dataclass(frozen=True)
class HoldoutResult:
    """A model's `predictions` and `scores` (`metric`, `model`, `baseline`) for the holdout period."""

    name: str
    predictions: DataFrame
    scores: DataFrame

    def report(self) -> list[Row]:
        """Log the scores, one line per metric, and return them."""
        scores = self.scores.collect()
        for score in scores:
            logger.info(
                "%s: held-out %s %s, baseline %s",
                self.name,
                score.metric,
                score.model,
                score.baseline,
            )
        return scores


def compare_to_baseline(
    df: DataFrame, metric: str, model_loss: Column, baseline_loss: Column
) -> DataFrame:
    """Return one score row with the mean loss of the model and of its baseline."""
    return df.agg(
        lit(metric).alias("metric"),
        avg(model_loss).alias("model"),
        avg(baseline_loss).alias("baseline"),
    )


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> DataFrame:
    """Return one score row with the ROC AUC. The baseline is 0.5, the AUC of any constant prediction."""
    label_counts = df.groupBy(probability_col).agg(
        count_if(label_col).cast("double").alias("positives"),
        count_if(~col(label_col)).cast("double").alias("negatives"),
    )
    bucket = floor(col(probability_col) * ROC_BLOCKS)
    cumulative_counts = with_running_aggregate(
        label_counts,
        "so_far",
        F.sum,
        col("negatives"),
        keys=[],
        order=[probability_col],
        block=bucket,
    )
    negatives_below = col("so_far") - col("negatives") / 2
    auc = try_divide(
        F.sum(col("positives") * negatives_below),
        F.sum("positives") * F.sum("negatives"),
    )
    return cumulative_counts.agg(
        lit("area_under_roc").alias("metric"),
        auc.alias("model"),
        lit(0.5).alias("baseline"),
    )
