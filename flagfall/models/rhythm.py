"""Cluster zones by their hourly pickup profiles."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    dense_rank,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
    zip_with,
)

from flagfall.functions.clock import HOURS_PER_DAY
from flagfall.operators.joins import with_pickup_zone
from flagfall.workspace import materialize

NUM_CLUSTERS = 4
MIN_PICKUPS = 20

_BLOCK_HOURS = HOURS_PER_DAY // NUM_CLUSTERS
# Floating-point tolerance for comparing hourly shares.
_EPSILON = 1e-12

Centroids = list[list[float]]


def build_hourly_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``trip_count``, ``profile`` (hourly shares) and ``busiest_block`` per known zone with enough pickups."""
    by_hour = map_from_entries(collect_list(struct("pickup_hour", "count")))
    hours = sequence(lit(0), lit(HOURS_PER_DAY - 1))
    counts = (
        with_pickup_zone(trips.groupBy("pulocationid", "pickup_hour").count(), zones)
        .groupBy(col("pulocationid").alias("locationid"))
        .agg(F.sum("count").alias("trip_count"), by_hour.alias("by_hour"))
        .filter(col("trip_count") >= MIN_PICKUPS)
        .withColumn(
            "pickups",
            transform(hours, lambda hour: zeroifnull(try_element_at("by_hour", hour))),
        )
    )
    block_totals = array(
        *(
            _total(F.slice("pickups", 1 + block * _BLOCK_HOURS, _BLOCK_HOURS))
            for block in range(NUM_CLUSTERS)
        )
    )
    return counts.select(
        "locationid",
        "trip_count",
        transform("pickups", lambda pickups: pickups / col("trip_count")).alias(
            "profile"
        ),
        array_position(block_totals, array_max(block_totals)).alias("busiest_block"),
    )


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Add ``cluster_id`` using k-means, with clusters numbered from 0 in order of their lowest zone id.

    Centroids are initialized by grouping zones by their busiest quarter of the day, so the result is deterministic
    and its inertia is no higher than that grouping's. MLlib's k-means does not accept initial centroids. Only the
    centroids are collected to the driver.
    """
    profiles = materialize(profiles)
    centroids = _compute_centroids(profiles, col("busiest_block"))
    if not centroids:
        return profiles.withColumn("cluster_id", lit(0))
    while True:
        prev_centroids = _fill_missing_centroids(profiles, centroids)
        assignment = _nearest_centroid(prev_centroids)
        centroids = _compute_centroids(profiles, assignment)
        if len(centroids) == len(prev_centroids) and np.allclose(
            centroids, prev_centroids, rtol=0, atol=_EPSILON
        ):
            break
    return (
        profiles.withColumn(
            "lowest_id", F.min("locationid").over(Window.partitionBy(assignment))
        )
        .withColumn("cluster_id", dense_rank().over(Window.orderBy("lowest_id")) - 1)
        .drop("lowest_id")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the zone count and mean pickup share for each cluster and hour."""
    return (
        clustered.select(
            "cluster_id", posexplode("profile").alias("pickup_hour", "share")
        )
        .groupBy("cluster_id", "pickup_hour")
        .agg(count("*").alias("zones"), avg("share").alias("mean_share"))
    )


def _compute_centroids(profiles: DataFrame, cluster_id: Column) -> Centroids:
    means = sorted(
        describe_clusters(profiles.withColumn("cluster_id", cluster_id)).collect()
    )
    return np.reshape([row.mean_share for row in means], (-1, HOURS_PER_DAY)).tolist()


def _fill_missing_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed empty clusters by farthest-point selection, stopping early if every profile matches a centroid."""
    while len(centroids) < NUM_CLUSTERS:
        farthest_point = F.max(
            struct(array_min(_squared_distances(centroids)), "profile")
        )
        squared_distance, profile = profiles.select(farthest_point).first()[0]
        if squared_distance < _EPSILON**2:
            break
        centroids = [*centroids, profile]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return array_position(distances, array_min(distances))


def _squared_distances(centroids: Centroids) -> Column:
    """Return the squared Euclidean distance from a zone's profile to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        return _total(
            zip_with(
                "profile",
                centroid,
                lambda share, mean_share: F.pow(share - mean_share, 2),
            )
        )

    return transform(lit(centroids), squared_distance)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
