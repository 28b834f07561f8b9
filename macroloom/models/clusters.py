"""Cluster economies by inflation profile using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from macroloom.models.profiles import Profiles, dot
from macroloom.sinks.store import Store

# Maximum centroid shift at convergence, small enough that no economy has a clearly closer centroid.
_CONVERGENCE_TOLERANCE = 1e-4
# Profiles that match to this many decimal places differ only by floating-point noise.
_DECIMAL_PLACES = 10
_MAX_ATTEMPTS = 10


def cluster_economies(
    profiles: Profiles, store: Store, k: int = 4, seed: int = 7
) -> DataFrame:
    """Save the centroids and return each economy's `cluster` and `distance` from its centroid.

    Produces `k` clusters, or one per distinct profile if there are fewer than `k`. Clusters are
    numbered in order of their lowest economy id, and each centroid is the mean of its members.
    """
    labelled = _assign_clusters(profiles.rows, k, seed)
    centroid = expr(
        f"array({', '.join(f'avg(profile[{m}])' for m in range(profiles.months))})"
    )
    min_economy_id = F.min("economy_id").alias("first")
    clusters = labelled.groupBy("label").agg(min_economy_id, centroid.alias("centre"))
    sorted_clusters = sort_array(collect_list(struct("first", "label", "centre")))
    numbered = clusters.select(posexplode(sorted_clusters).alias("position", "group"))
    centroids = store.save(
        "models/cluster_centres",
        numbered.select(
            (col("position") + 1).alias("cluster"), "group.label", "group.centre"
        ),
    )
    deviation = zip_with("profile", "centre", lambda value, mean: value - mean)
    # Broadcasting is safe because there are at most k centroids.
    return labelled.join(broadcast(centroids), "label").select(
        "economy_id", "cluster", sqrt(dot(deviation, deviation)).alias("distance")
    )


def _assign_clusters(profiles_df: DataFrame, k: int, seed: int) -> DataFrame:
    rounded_profile = transform(
        "profile", lambda x: rint(x * 10**_DECIMAL_PLACES) / 10**_DECIMAL_PLACES + 0.0
    )
    distinct_profiles = [
        profile
        for (profile,) in profiles_df.select(rounded_profile).distinct().take(k + 1)
    ]
    if len(distinct_profiles) <= k:
        profile_lookup = array(*map(lit, distinct_profiles)).cast(
            "array<array<double>>"
        )
        return profiles_df.withColumn(
            "label", array_position(profile_lookup, rounded_profile)
        )
    features_df = profiles_df.withColumn("features", array_to_vector(rounded_profile))
    k_means = KMeans(
        k=k, initSteps=k, tol=_CONVERGENCE_TOLERANCE, maxIter=300, predictionCol="label"
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_MAX_ATTEMPTS} starts"
    )
