"""City-to-airport proximity searches and spatial clustering of cities."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from kerbflow.extract.airports import read_discovered_airports
from kerbflow.functions.geo import has_valid_position
from kerbflow.operators.density import cluster_by_density
from kerbflow.operators.groups import top_per_key, add_group_aggregates
from kerbflow.operators.spatial import nearest_neighbour_join, nearest_few, radius_join
from kerbflow.runtime import run_concurrently, materialize, materialize_as_parquet
from kerbflow.schemas import AIRPORT_CATALOGUE, CITY, FLIGHT
from kerbflow.sources.inputs import read_table, read_tables

SEARCH_RADIUS_KM = 50.0
SEARCH_LIMIT = 10


def read_geolocated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, CITY)
        .filter(has_valid_position())
        .select("city_id", "latitude", "longitude")
    )


def read_geolocated_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct valid coordinates of each ICAO code in the airport catalogue."""
    valid_airports = read_table(spark, data_dir, AIRPORT_CATALOGUE).filter(
        has_valid_position() & (col("icao") != "")
    )
    return valid_airports.select("icao", "latitude", "longitude").distinct()


def airports_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Find all catalogue airports within `radius_km` of each city, using each ICAO code's nearest location."""
    return _min_city_airport_distances(
        read_geolocated_cities(spark, data_dir),
        read_geolocated_airports(spark, data_dir),
        radius_km,
    )


def top_airports_per_city(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = SEARCH_RADIUS_KM,
    k: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return the `k` nearest airports within `radius_km` of each city, ranked by distance.

    In dense areas, airports beyond a city's nearest are counted in aggregate. That could double-count the few ICAO
    codes with multiple locations, so those are joined to cities individually.
    """
    cities = read_geolocated_cities(spark, data_dir)
    coord_cols = ["latitude", "longitude"]
    airports = materialize_as_parquet(
        add_group_aggregates(
            read_geolocated_airports(spark, data_dir), ["icao"], positions=count("*")
        )
    )
    single_site, multi_site = (
        airports.filter(cond).drop("positions")
        for cond in ("positions = 1", "positions > 1")
    )

    # Only the first k codes at a location can be returned. The kth is weighted to include the rest in the count.
    site_counts = single_site.groupBy(*coord_cols).count()
    weight = when(col("place") == k, col("count") - k + 1).otherwise(1).alias("codes")
    points = top_per_key(single_site, coord_cols, ["icao"], k, "place").join(
        site_counts, coord_cols
    )
    nearest, multi_site_pairs = run_concurrently(
        spark,
        [
            partial(
                nearest_few,
                cities,
                points.select(*coord_cols, "icao", weight),
                radius_km,
                k,
                "codes",
            ),
            partial(_min_city_airport_distances, cities, multi_site, radius_km),
        ],
    )
    matches = materialize(
        nearest.drop(*coord_cols).unionByName(
            multi_site_pairs.withColumn("codes", lit(1))
        )
    )
    totals = matches.groupBy("city_id").agg(F.sum("codes").alias("airports_in_reach"))
    top_k = top_per_key(
        matches.dropna(subset="icao"),
        ["city_id"],
        ["distance_km", "icao"],
        k,
        "distance_rank",
    )
    return top_k.join(totals, "city_id").select(
        "city_id", "distance_rank", "icao", "distance_km", "airports_in_reach"
    )


def nearest_airport_any_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's nearest airport with recorded arrivals, with no distance limit."""
    city, flight = read_tables(spark, data_dir, CITY, FLIGHT)
    active_airports = flight.select(col("arrival_icao").alias("icao")).distinct()
    nearest = nearest_neighbour_join(
        read_geolocated_cities(spark, data_dir),
        read_geolocated_airports(spark, data_dir).join(active_airports, "icao"),
    )
    return (
        city.select("city_id")
        .join(nearest, "city_id", "left")
        .select("city_id", "icao", "distance_km")
    )


def airport_search_audit(
    spark: SparkSession, data_dir: str, radius_km: float = SEARCH_RADIUS_KM
) -> DataFrame:
    """Reconcile remote airport search results against the catalogue airports within `radius_km`."""
    keys = ["city_id", "icao"]
    search_results = materialize(
        read_discovered_airports(spark, data_dir, "city_id", "arrival_icao").toDF(*keys)
    )
    search_distances = nearest_neighbour_join(
        search_results.join(read_geolocated_cities(spark, data_dir), "city_id"),
        read_geolocated_airports(spark, data_dir),
        by=["icao"],
    )
    combined = (
        search_results.withColumn("searched", lit(True))
        .unionByName(
            search_distances.select(*keys, "distance_km"), allowMissingColumns=True
        )
        .unionByName(
            airports_within_radius(spark, data_dir, radius_km), allowMissingColumns=True
        )
    )
    distance = F.min("distance_km")
    finding = (
        when(count("searched") == 0, "catalogue_only")
        .when(distance <= radius_km, "both")
        .when(distance > radius_km, "too_far")
        .otherwise("not_located")
    )
    return combined.groupBy(*keys).agg(
        finding.alias("finding"), distance.alias("distance_km")
    )


def truck_service_zones(
    spark: SparkSession, data_dir: str, radius_km: float = 30.0, min_cities: int = 3
) -> DataFrame:
    """Cluster cities by density into zones that one relocation truck depot could serve."""
    zones = cluster_by_density(
        read_geolocated_cities(spark, data_dir), "city_id", radius_km, min_cities
    )
    return zones.withColumnRenamed("cluster", "zone_id")


def _min_city_airport_distances(
    cities: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    pairs = radius_join(cities, airports, radius_km)
    return pairs.groupBy("city_id", "icao").agg(
        F.min("distance_km").alias("distance_km")
    )
