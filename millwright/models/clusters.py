"""Cluster machines by health profile so that each cluster can have its own maintenance plan."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.functions.measures import count_status, uptime_pct
from millwright.functions.numbers import percent
from millwright.scratch import materialize
from millwright.session import run_concurrently

FEATURES = ("UPTIME_PCT", "ERROR_PCT", "DOWN_PCT")
MIN_LOG_ENTRIES = 20
# k-means can converge to a poor local optimum, so run it once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def cluster_machines(health: DataFrame, k: int = 4) -> DataFrame:
    """Return each machine's profile and ``CLUSTER_NO``, assigned by k-means on standardized features.

    Cluster 0 has the highest uptime. Machines with too few entries or unknown uptime get a null cluster.
    """
    by_machine = health.filter(F.isnotnull("MACHINE_ID")).groupBy("MACHINE_ID")
    profiles = by_machine.agg(
        uptime_pct().alias("UPTIME_PCT"),
        percent(count_status("Error"), F.count("*")).alias("ERROR_PCT"),
        percent(count_status("Down"), F.count("*")).alias("DOWN_PCT"),
        F.count("*").alias("ENTRIES"),
    )
    profiles = materialize(profiles, "machine-profiles")
    is_eligible = (F.col("ENTRIES") >= MIN_LOG_ENTRIES) & (
        F.abs("UPTIME_PCT") < float("inf")
    )
    stats = (
        profiles.filter(is_eligible)
        .agg(*[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES])
        .first()
    )

    cluster_no = F.lit(None).cast("int")
    if stats[0][0] is not None:
        scaled = [
            (F.col(name) - mean) / (stddev or 1.0)
            for name, (mean, stddev) in zip(FEATURES, stats)
        ]
        features_df = profiles.filter(is_eligible).select(
            array_to_vector(F.array(*scaled)).alias("features")
        )
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(scaled, centroid))
                for centroid in _fit_centroids(features_df, k)
            ]
        )
        cluster_no = F.when(
            is_eligible, F.array_position(distances, F.array_min(distances)) - 1
        ).cast("int")
    return profiles.select("MACHINE_ID", *FEATURES, cluster_no.alias("CLUSTER_NO"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean feature values."""
    by_cluster = clustered.filter(F.isnotnull("CLUSTER_NO")).groupBy("CLUSTER_NO")
    return by_cluster.agg(
        F.count("*").alias("MACHINES"), *[F.avg(name).alias(name) for name in FEATURES]
    )


def _fit_centroids(features_df: DataFrame, k: int) -> list[list[float]]:
    # The block solver fails when there are fewer distinct points than clusters.
    fit_jobs = [
        partial(KMeans(k=k, seed=seed, tol=0.01, solver="row").fit, features_df)
        for seed in SEEDS
    ]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )
