"""Identify service profiles by clustering stops on their headway distributions."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count_if, lit

from stopclock.operators.headways import SERIES_KEY
from stopclock.session import run_concurrently
from stopclock.sources.scratch import materialize

# Inclusive ranges of headway minutes.
HEADWAY_BINS = ((1, 5), (6, 10), (11, 20), (21, 40), (41, 120))
SHARE_COLUMNS = tuple(f"share_{low}_{high}" for low, high in HEADWAY_BINS)

# K-means only converges to a local optimum, so it is run with several seeds.
SEEDS = (1, 2, 3)


def build_profiles(headways_df: DataFrame, min_headways: int = 20) -> DataFrame:
    """Compute the fraction of headways in each bin for every series with at least `min_headways` observations."""
    count = F.count("*")
    share_exprs = [
        (count_if(col("headway_minutes").between(*bounds)) / count).alias(name)
        for bounds, name in zip(HEADWAY_BINS, SHARE_COLUMNS, strict=True)
    ]
    profiles_df = headways_df.groupBy(*SERIES_KEY).agg(
        count.alias("observation_count"), *share_exprs
    )
    return profiles_df.where(col("observation_count") >= min_headways)


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster_id`, numbered from the most to the least frequent service."""
    df = materialize(profiles_df)
    if df.isEmpty():
        return df.withColumn("cluster_id", lit(0))
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(df)
    fit_tasks = [
        partial(KMeans(k=num_clusters, seed=seed, maxIter=100).fit, features_df)
        for seed in SEEDS
    ]
    model = min(run_concurrently(df.sparkSession, fit_tasks), key=_model_selection_key)

    bin_midpoints = [sum(bounds) / 2 for bounds in HEADWAY_BINS]
    mean_headways = [float(centre @ bin_midpoints) for centre in model.clusterCenters()]
    cluster_order = sorted(range(len(mean_headways)), key=mean_headways.__getitem__)
    cluster_id = (array_position(lit(cluster_order), col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *df.columns, cluster_id.alias("cluster_id")
    )


def compute_cluster_centres(clustered_df: DataFrame) -> DataFrame:
    """Return the size and mean profile of each cluster."""
    mean_exprs = [avg(name).alias(name) for name in SHARE_COLUMNS]
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("size"), *mean_exprs
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    num_nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_nonempty_clusters, model.summary.trainingCost
