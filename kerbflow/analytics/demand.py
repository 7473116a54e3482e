"""Ride demand reports based on flight arrivals and forecast weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lead,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from kerbflow.analytics.flight_weather import city_arrival_weather
from kerbflow.analytics.population import get_yearly_population
from kerbflow.functions.geo import distance_km, has_valid_position
from kerbflow.functions.weather import is_rain_likely
from kerbflow.operators.groups import top_per_key
from kerbflow.operators.joins import skew_join
from kerbflow.operators.spatial import summarize_within_radius
from kerbflow.runtime import materialize
from kerbflow.schemas import CITY, POPULATION, WEATHER
from kerbflow.sources.inputs import read_table, read_tables
from kerbflow.sources.outputs import write_output

TRUCK_RANGE_KM = 100.0


def city_block_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the demand table: weather, arrivals and population per city and forecast block."""
    weather, population = read_tables(spark, data_dir, WEATHER, POPULATION)
    arrival_counts = (
        city_arrival_weather(spark, data_dir)
        .filter(col("weather_id").isNotNull())
        .groupBy("weather_id")
        .agg(
            count("*").alias("arrivals"),
            count_distinct("arrival_icao").alias("active_airports"),
        )
    )
    next_year = lead("year").over(Window.partitionBy("city_id").orderBy("year"))
    yearly_population = get_yearly_population(population).withColumn(
        "next_year", next_year
    )
    year = F.year("forecast_time")
    in_effective_range = (col("year") <= year) & (
        col("next_year").isNull() | (year < col("next_year"))
    )
    blocks = skew_join(
        weather, yearly_population, ["city_id"], "left", in_effective_range
    )
    demand = blocks.join(arrival_counts, "weather_id", "left").select(
        "city_id",
        "forecast_time",
        "outlook",
        "temperature",
        "wind_speed",
        "rain_prob",
        zeroifnull("arrivals").alias("arrivals"),
        zeroifnull("active_airports").alias("active_airports"),
        "population_size",
    )
    return write_output(demand, output_dir, "city_block_demand")


def wet_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of arrivals for which rain is likely, per city and day."""
    arrivals = city_arrival_weather(spark, data_dir).filter(
        col("arrival_time").isNotNull()
    )
    return arrivals.groupBy(
        "city_id", col("arrival_time").cast("date").alias("arrival_date")
    ).agg(
        count("*").alias("arrivals"),
        count("rain_prob").alias("with_forecast"),
        count_if(is_rain_likely()).alias("wet_arrivals"),
        try_divide(count_if(is_rain_likely()), count("rain_prob")).alias("wet_share"),
        F.sum(1 - col("rain_prob").cast("double")).alias("expected_dry"),
    )


def arrivals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up arrivals, distinct flight numbers and rain exposure by airport, city and country, with a grand total."""
    per_flight_num = (
        city_arrival_weather(spark, data_dir)
        .groupBy("city_id", "arrival_icao", "flight_num")
        .agg(
            count("*").alias("arrivals"),
            count_if(is_rain_likely()).alias("wet_arrivals"),
        )
    )
    grain = (
        when(grouping("country") == 1, "total")
        .when(grouping("city_id") == 1, "country")
        .when(grouping("arrival_icao") == 1, "city")
        .otherwise("airport")
    )
    rollup_cols = ["country", "city_id", "arrival_icao"]
    rollup = (
        per_flight_num.join(read_table(spark, data_dir, CITY), "city_id")
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.sum("arrivals").alias("arrivals"),
            count_distinct("flight_num").alias("flight_numbers"),
            F.sum("wet_arrivals").alias("wet_arrivals"),
        )
    )
    return rollup.select(
        "grain", *rollup_cols, "arrivals", "flight_numbers", "wet_arrivals"
    )


def relocation_candidates(
    spark: SparkSession, data_dir: str, range_km: float = TRUCK_RANGE_KM
) -> DataFrame:
    """For each city and day, find the city in range with the most dry-weather arrivals, if they exceed its own."""
    city, weather = read_tables(spark, data_dir, CITY, WEATHER)
    dry_counts = (
        city_arrival_weather(spark, data_dir)
        .filter(~is_rain_likely())
        .groupBy("city_id", col("arrival_time").cast("date").alias("plan_date"))
        .count()
    )
    city_days = (
        weather.select("city_id", col("forecast_time").cast("date").alias("plan_date"))
        .distinct()
        .join(dry_counts, ["city_id", "plan_date"], "left")
        .join(city.filter(has_valid_position()), "city_id")
        .select(
            "city_id",
            "plan_date",
            "city_name",
            "latitude",
            "longitude",
            zeroifnull("count").alias("dry_arrivals"),
        )
    )
    return find_best_target_cities(materialize(city_days), range_km)


def find_best_target_cities(city_days: DataFrame, range_km: float) -> DataFrame:
    """For each city-day, find the differently named city in range with the most `dry_arrivals`.

    Candidates sort best first, with ties broken by lowest id. A group of cities is represented by its best
    candidate, unless that candidate has the same name as the source city. Only the top two city names at each
    location can ever be selected, so the rest are pruned.
    """
    candidate = struct(
        (-col("dry_arrivals")).alias("negated_arrivals"),
        "city_id",
        "city_name",
        "latitude",
        "longitude",
    )
    keys = ["plan_date", "latitude", "longitude"]
    per_name = (
        city_days.filter(col("dry_arrivals") > 0)
        .groupBy(*keys, "city_name")
        .agg(F.min(candidate).alias("offer"))
    )
    candidates = top_per_key(per_name, keys, ["offer"], 2, "place").select(
        *keys,
        "offer",
        col("city_name").alias("first_name"),
        col("city_name").alias("last_name"),
    )
    name = col("city_name")
    target_count = -col("offer.negated_arrivals")
    matches = summarize_within_radius(
        city_days,
        materialize(candidates),
        range_km,
        {"offer": F.min, "first_name": F.min, "last_name": F.max},
        by=["plan_date"],
        wanted=(target_count > col("dry_arrivals"))
        & ((col("first_name") != name) | (col("last_name") != name)),
        conclusive=col("offer.city_name") != name,
    )
    best_matches = matches.groupBy("city_id", *keys, "dry_arrivals").agg(
        F.min("offer").alias("offer")
    )
    return best_matches.select(
        "city_id",
        "plan_date",
        "dry_arrivals",
        col("offer.city_id").alias("target_city_id"),
        target_count.alias("target_dry_arrivals"),
        distance_km("latitude", "longitude", "offer.latitude", "offer.longitude").alias(
            "distance_km"
        ),
    )
