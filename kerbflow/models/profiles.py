"""K-means clustering of cities by their hourly arrival distribution."""

from __future__ import annotations

import itertools
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    lit,
    log,
    map_from_entries,
    min_by,
    pmod,
    posexplode,
    struct,
    transform,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kerbflow.analytics.arrivals import count_timed_arrivals_per_city
from kerbflow.runtime import materialize
from kerbflow.sources.outputs import write_output

HOURS = range(24)
MIN_ARRIVALS = 100

# K-means has converged once no centroid moves further than this in an iteration.
CONVERGENCE_TOLERANCE = 1e-5

Centroids = list[list[float]]


def build_hourly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city with enough `arrivals`, with a `profile` array of its arrival share for each hour of the day."""
    hourly_counts = count_timed_arrivals_per_city(
        spark, data_dir, hour=F.hour("arrival_time")
    )
    city_counts = hourly_counts.groupBy("city_id").agg(
        F.sum("arrivals").alias("arrivals"),
        map_from_entries(collect_list(struct("hour", "arrivals"))).alias("by_hour"),
    )
    profile = transform(
        lit(list(HOURS)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("arrivals"),
    )
    return city_counts.filter(col("arrivals") >= MIN_ARRIVALS).select(
        "city_id", "arrivals", profile.alias("profile")
    )


def assign_clusters(
    profiles: DataFrame, clusters: int, most_passes: int = 300
) -> DataFrame:
    """Assign a `cluster_id` using k-means. No cluster is empty unless there are too few distinct profiles.

    Initialization hashes the city ids and means use decimal arithmetic, so the result is deterministic for any data
    size and partitioning. Raises `ArithmeticError` if it does not converge within `most_passes` iterations.
    """
    profiles, centroids = materialize(profiles), []
    for _ in range(most_passes):
        while len(centroids) < clusters and (
            sampled_centroid := _sample_centroid(profiles, centroids)
        ):
            centroids.append(sampled_centroid)
        assignments = profiles.withColumn(
            "cluster_id", _nearest_centroid(centroids)["cluster_id"]
        )
        prev_centroids, centroids = centroids, _compute_centroids(assignments)
        if len(prev_centroids) == len(centroids) and all(
            math.dist(*pair) <= CONVERGENCE_TOLERANCE
            for pair in zip(prev_centroids, centroids)
        ):
            return assignments
    raise ArithmeticError(f"the clusters have not settled after {most_passes} passes")


def cluster_city_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster cities by their hourly arrival profile, and write each cluster's centroid."""
    assignments = assign_clusters(build_hourly_profiles(spark, data_dir), clusters)
    centroid = array(*(avg(col("profile")[hour]) for hour in HOURS))
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("cities"), centroid.alias("centre")
    )
    write_output(centroids, output_dir, "cluster_centres")
    return assignments


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared distance from a row's profile to the nearest centroid, and its `cluster_id`."""

    def squared_distance(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        total = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(total.alias("squared"), index.alias("cluster_id"))

    return array_min(
        transform(
            from_json(lit(json.dumps(centroids)), "array<array<double>>"),
            squared_distance,
        )
    )


def _sample_centroid(profiles: DataFrame, centroids: Centroids) -> list[float] | None:
    """Sample a profile weighted by squared distance to its nearest centroid (k-means++), or None if none is left."""
    weight = coalesce(_nearest_centroid(centroids)["squared"], lit(1.0))
    uniform = (pmod(xxhash64("city_id", lit(len(centroids))), lit(2**40)) + 1) / 2**40
    sampling_key = struct(-log(uniform) / weight, "city_id")
    return profiles.filter(weight > 0).agg(min_by("profile", sampling_key)).first()[0]


def _compute_centroids(assignments: DataFrame) -> Centroids:
    shares = assignments.select(
        "cluster_id", posexplode("profile").alias("hour", "share")
    )
    means = sorted(
        shares.groupBy("cluster_id", "hour")
        .agg(avg(col("share").cast("decimal(18,15)")))
        .collect()
    )
    return [
        [float(mean) for *_, mean in cluster_rows]
        for _, cluster_rows in itertools.groupby(means, lambda row: row.cluster_id)
    ]
