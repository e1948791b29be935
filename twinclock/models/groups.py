"""Clustering of streams and symbols by timing behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.columns import RECEPTION
from twinclock.functions.ticks import raw_lag
from twinclock.functions.time import floor_to
from twinclock.operators.similarity import resolve_components, find_nearest_neighbors
from twinclock.plans.summaries import STREAM_REGIME_KEYS
from twinclock.session import run_concurrently
from twinclock.settings import DEFAULT_SETTINGS, SECOND, Settings
from twinclock.sources.scratch import stage

PROFILE_FEATURES = ("log_count", "mean_log_lag", "mean_log_distortion", "stretch_share")
# Standard deviations up to this value are treated as floating-point noise in a constant feature.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def find_stall_groups(
    ticks: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link each symbol to its nearest neighbor by stalled seconds, and find the connected components.

    A symbol's set holds at most one entry per second, regardless of how many of its ticks stalled.
    """
    stalls = ticks.where(raw_lag() >= settings.stall_lag).select(
        "exchange", "symbol", floor_to(F.col(RECEPTION), SECOND)
    )
    members = resolve_components(
        find_nearest_neighbors(stage(stalls.toDF("scope", "id", "item").distinct()))
    )
    groups = members.groupBy("scope", "link").agg(
        F.min("id").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return members.join(groups, ["scope", "link"]).select(
        F.col("scope").alias("exchange"),
        F.col("id").alias("symbol"),
        F.col("size").alias("stalled_seconds"),
        "group_symbol",
        "group_size",
    )


def _build_profiles(timing: DataFrame) -> DataFrame:
    return (
        timing.groupBy(*STREAM_REGIME_KEYS)
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.avg(F.log1p("lag_micro")).alias("mean_log_lag"),
            F.avg(F.log1p(F.abs("d_micro"))).alias("mean_log_distortion"),
            F.avg((F.col("d_micro") > 0).cast("int")).alias("stretch_share"),
        )
        .where(F.col("stretch_share").isNotNull())
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_seeds: int
) -> KMeansModel:
    """Fit several seeds concurrently and return the best model, as k-means finds only local optima."""

    def fit_model(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=15, tol=0.01).fit(
            points
        )

    def score_model(model: KMeansModel) -> tuple[int, float]:
        nonempty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return nonempty_clusters, -model.summary.trainingCost

    models = run_concurrently(points.sparkSession, fit_model, range(num_seeds))
    scores = run_concurrently(points.sparkSession, score_model, models)
    return models[scores.index(max(scores))]


def cluster_streams(
    timing: DataFrame, num_clusters: int = 4, num_seeds: int = 8
) -> DataFrame:
    """Cluster the timing profiles of streams and regimes, numbering clusters by ascending lag."""
    profiles = stage(_build_profiles(timing))
    stddevs = profiles.agg(
        *[F.stddev_pop(name).alias(name) for name in PROFILE_FEATURES]
    ).first()
    varying_features = [
        name
        for name in PROFILE_FEATURES
        if (stddevs[name] or 0) > _ZERO_VARIANCE_TOLERANCE
    ]
    if not varying_features:
        return profiles.withColumn("cluster", F.lit(1))
    scaled = F.array(*[F.col(name) / stddevs[name] for name in varying_features])
    points = profiles.withColumn("features", array_to_vector(scaled))
    predictions = _fit_best_kmeans(points, num_clusters, num_seeds).transform(points)
    lags = (
        predictions.groupBy("prediction")
        .agg(F.avg("mean_log_lag").alias("lag"))
        .collect()
    )
    labels_by_lag = [
        label for _, label in sorted((row.lag, row.prediction) for row in lags)
    ]
    cluster = F.array_position(F.lit(labels_by_lag), F.col("prediction")).cast("int")
    return predictions.select(*profiles.columns, cluster.alias("cluster"))
