"""Graph analytics over cities, airports and flight routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, zeroifnull

from kerbflow.analytics.arrivals import is_airport_code
from kerbflow.analytics.geography import read_geolocated_airports
from kerbflow.extract.airports import read_discovered_airports
from kerbflow.functions.geo import distance_km
from kerbflow.operators.graph import connected_components, page_rank, shortest_paths
from kerbflow.operators.groups import add_group_aggregates
from kerbflow.runtime import materialize
from kerbflow.schemas import CITY, FLIGHT
from kerbflow.sources.inputs import read_table


def build_route_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one edge per `source` and `target` airport pair, with the flight count as `weight`."""
    endpoints = col("departure_icao").alias("source"), col("arrival_icao").alias(
        "target"
    )
    return materialize(
        read_table(spark, data_dir, FLIGHT)
        .groupBy(*endpoints)
        .agg(count("*").alias("weight"))
    )


def shared_airport_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into regions: the connected components of cities that share an airport.

    Each airport's cities are linked to the one with the lowest `city_id`, which avoids generating all city pairs.
    """
    discovered = materialize(
        read_discovered_airports(spark, data_dir, "city_id", "arrival_icao")
    )
    with_anchor = add_group_aggregates(
        discovered, ["arrival_icao"], anchor=F.min("city_id")
    )
    components = connected_components(
        with_anchor.select(col("city_id").alias("a"), col("anchor").alias("b"))
    )
    icao_counts = (
        discovered.groupBy("arrival_icao")
        .agg(F.min("city_id").alias("city_id"))
        .groupBy("city_id")
        .count()
    )
    members = (
        read_table(spark, data_dir, CITY)
        .join(components.withColumnRenamed("node", "city_id"), "city_id", "left")
        .join(icao_counts, "city_id", "left")
        .select(
            "city_id",
            coalesce("component", "city_id").alias("region_id"),
            zeroifnull("count").alias("codes"),
        )
    )
    regions = add_group_aggregates(
        members, ["region_id"], region_cities=count("*"), region_airports=F.sum("codes")
    )
    return regions.drop("codes")


def shortest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths, in legs and kilometres, from the busiest hub to each airport in the route graph."""
    nodes = (
        read_geolocated_airports(spark, data_dir)
        .groupBy("icao")
        .agg(F.min(struct("latitude", "longitude")))
    )
    inbound = build_route_edges(spark, data_dir).join(
        nodes.toDF("target", "to"), "target"
    )
    hub = (
        inbound.select(col("target").alias("icao"), "weight")
        .unionByName(nodes.select("icao", lit(0).alias("weight")))
        .groupBy(col("icao").alias("node"))
        .agg(F.sum("weight").alias("arrivals"))
        .orderBy(desc("arrivals"), "node")
        .limit(1)
    )
    length = distance_km(
        "from.latitude", "from.longitude", "to.latitude", "to.longitude"
    ).alias("length")
    edges = inbound.join(nodes.toDF("source", "from"), "source").filter(
        col("source") != col("target")
    )
    return shortest_paths(edges.select("source", "target", length), hub).toDF(
        "icao", "fewest_legs", "shortest_km"
    )


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank on the route graph, to prioritize vehicle placement."""
    is_valid_route = (
        is_airport_code("source")
        & is_airport_code("target")
        & (col("source") != col("target"))
    )
    routes = build_route_edges(spark, data_dir).filter(is_valid_route)
    ranked = page_rank(routes)
    for endpoint, count_col in (("target", "arrivals"), ("source", "departures")):
        flight_counts = routes.groupBy(col(endpoint).alias("node")).agg(
            F.sum("weight").alias(count_col)
        )
        ranked = ranked.join(flight_counts, "node", "left").withColumn(
            count_col, zeroifnull(count_col)
        )
    return ranked.select(col("node").alias("icao"), "arrivals", "departures", "score")
