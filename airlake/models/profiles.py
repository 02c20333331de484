"""Cluster cities by their diurnal PM2.5 profile, such as rush-hour or night-time heating peaks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airlake.operators.cleaning import (
    concentrations,
    drop_null_rows,
    with_local_time_parts,
)
from airlake.schemas import CITY_KEYS
from airlake.scratch import materialize

HOURS = 24


def build_city_profiles(raw: DataFrame) -> DataFrame:
    """Build each city's ``profile``: mean log PM2.5 per local hour, centered on the 24-hour mean.

    Cities missing any of the 24 hours are excluded.
    """
    levels = col("levels")
    mean_level = aggregate(levels, lit(0.0), lambda acc, level: acc + level) / HOURS
    return (
        with_local_time_parts(drop_null_rows(concentrations(raw, ["pm25"]), *CITY_KEYS))
        .groupBy(*CITY_KEYS, "hour")
        .agg(avg(log("value")).alias("level"))
        .groupBy(*CITY_KEYS)
        .agg(sort_array(collect_list(struct("hour", "level")))["level"].alias("levels"))
        .filter(size(levels) == HOURS)
        .select(
            *CITY_KEYS,
            transform(levels, lambda level: level - mean_level).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means and return each city's ``cluster`` and its ``distance`` from the centroid.

    Clusters are initialized by the time of day at which each city peaks. This makes the result
    deterministic and keeps cluster ids meaningful, and iterating can only improve on that grouping.
    Spark ML's k-means does not support custom initialization. Each iteration collects one row per
    cluster, and the loop stops when a cluster assignment repeats.
    """
    profiles = materialize(profiles)
    profile = col("profile")
    peak_hour = array_position(profile, array_max(profile)) - 1
    cluster = floor(peak_hour * num_clusters / HOURS).cast("int")
    centroids, fingerprint = _compute_centroids(profiles, cluster)
    seen = set()
    while centroids and fingerprint not in seen:
        seen.add(fingerprint)
        cluster = _nearest_centroid(
            _reseed_empty_cluster(profiles, centroids, num_clusters)
        )["cluster"]
        centroids, fingerprint = _compute_centroids(profiles, cluster)
    distances = [
        when(col("cluster") == cluster_id, _euclidean_distance(centroid))
        for cluster_id, centroid in centroids.items()
    ]
    distance = coalesce(*distances, lit(0.0)).alias("distance")
    return profiles.withColumn("cluster", cluster).select(
        *CITY_KEYS, "cluster", distance
    )


def _compute_centroids(
    profiles: DataFrame, cluster: Column
) -> tuple[dict[int, np.ndarray], frozenset]:
    """Return each cluster's centroid and a fingerprint of the cluster assignment."""
    centroid = array(*[avg(col("profile")[hour]) for hour in range(HOURS)])
    membership_hash = bit_xor(xxhash64(*CITY_KEYS))
    rows = (
        profiles.groupBy(cluster.alias("cluster"))
        .agg(centroid, membership_hash)
        .collect()
    )
    centroids = {cluster_id: np.array(values) for cluster_id, values, _ in rows}
    return centroids, frozenset(
        (cluster_id, hash_value) for cluster_id, _, hash_value in rows
    )


def _reseed_empty_cluster(
    profiles: DataFrame, centroids: dict[int, np.ndarray], num_clusters: int
) -> dict[int, np.ndarray]:
    """Reseed the first empty cluster, if any, with the profile farthest from its nearest centroid."""
    empty_clusters = sorted(set(range(num_clusters)) - set(centroids))
    if not empty_clusters:
        return centroids
    farthest_profile = profiles.agg(
        F.max(struct(_nearest_centroid(centroids)["distance"], "profile"))["profile"]
    )
    return {**centroids, empty_clusters[0]: np.array(farthest_profile.first()[0])}


def _nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    candidates = [
        struct(
            _euclidean_distance(centroid).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in centroids.items()
    ]
    return array_min(array(*candidates))


def _euclidean_distance(centroid: np.ndarray) -> Column:
    diffs = zip_with("profile", lit(centroid), lambda x, y: x - y)
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
