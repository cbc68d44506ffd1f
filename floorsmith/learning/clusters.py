"""Cluster ad units by their hourly reward profile."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import summed
from floorsmith.functions.rewards import reward_totals
from floorsmith.plans.joins import broadcast_if_small
from floorsmith.plans.materialize import checkpoint, pin
from floorsmith.plans.ordering import with_rank
from floorsmith.schema import HOURS_PER_DAY

FIRST_ITERATIONS = 300
_CONVERGENCE_THRESHOLD = 0.99
_MAX_FIT_ATTEMPTS = 10
_PROFILES_PER_TASK = 50_000


def hourly_profiles(rows: DataFrame) -> DataFrame:
    """Compute each ad unit's mean reward per hour, normalized by its overall mean.

    Only ad units with a positive total reward are included. Hours without rows default to 1.0.
    """
    mean_reward = F.col("reward_sum") / F.col("examples")
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(
            F.try_element_at("by_hour", hour) / mean_reward, F.lit(1.0)
        ),
    )
    return (
        rows.groupBy("adunit", "hour")
        .agg(*reward_totals())
        .groupBy("adunit")
        .agg(
            *summed("examples", "reward_sum"),
            F.map_from_entries(F.collect_list(F.struct("hour", mean_reward))).alias(
                "by_hour"
            ),
        )
        .filter(F.col("reward_sum") > 0)
        .select("adunit", "examples", profile.alias("profile"))
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its squared ``distance`` to the centroid."""
    points_df = checkpoint(profiles_df)
    distinct_df = pin(points_df.select("profile").distinct().limit(num_clusters + 1))
    if distinct_df.count() <= num_clusters:
        ranked_df = with_rank(distinct_df, ["profile"], "rank")
        cluster_ids_df = ranked_df.selectExpr("profile", "int(rank) AS cluster")
        assigned_df = points_df.join(broadcast_if_small(cluster_ids_df), "profile")
    else:
        vectors_df = points_df.withColumn("features", array_to_vector(F.col("profile")))
        assigned_df = _fit_kmeans(vectors_df, num_clusters, seed).transform(vectors_df)
    distance = _squared_distance(F.col("centre"))
    return assigned_df.join(
        broadcast_if_small(_compute_centroids(assigned_df)), "cluster"
    ).select(*points_df.columns, "cluster", distance.alias("distance"))


def _compute_centroids(assigned_df: DataFrame) -> DataFrame:
    means = [F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY)]
    return assigned_df.groupBy("cluster").agg(F.array(*means).alias("centre"))


def _squared_distance(centroid: Column) -> Column:
    diffs = F.zip_with("profile", centroid, lambda value, mean: value - mean)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _has_converged(assigned_df: DataFrame) -> bool:
    """Return whether nearly every profile is assigned to its nearest centroid, allowing ties."""
    centroids = _compute_centroids(assigned_df).collect()
    distances = [
        _squared_distance(F.lit(centroid)) for _, centroid in sorted(centroids)
    ]
    is_nearest = F.get(F.array(distances), "cluster") <= F.array_min(F.array(distances))
    return (
        assigned_df.agg(F.avg(is_nearest.cast("int"))).first()[0]
        >= _CONVERGENCE_THRESHOLD
    )


def _fit_kmeans(vectors_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more iterations if it does not converge."""
    # Initial centroids are sampled by row position, so reproducibility needs fixed partitioning and order.
    num_partitions = math.ceil(vectors_df.count() / _PROFILES_PER_TASK)
    partitioned_df = checkpoint(
        vectors_df.repartition(num_partitions, "adunit").sortWithinPartitions("adunit")
    )
    # One init step per cluster finds enough distinct centroids even with many duplicate profiles.
    kmeans = KMeans(predictionCol="cluster", k=num_clusters, initSteps=num_clusters)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans.setParams(maxIter=FIRST_ITERATIONS << attempt, tol=1e-4 / 100**attempt)
        model = kmeans.setSeed(seed + attempt).fit(partitioned_df)
        if all(model.summary.clusterSizes) and _has_converged(
            model.transform(partitioned_df)
        ):
            return model
    raise ArithmeticError(
        f"k-means found no {num_clusters} settled clusters in {_MAX_FIT_ATTEMPTS} starts"
    )
