"""Approximate aggregations over the full history, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.analytics.arrivals import is_airport_code
from kerbflow.analytics.flight_weather import filter_airports_with_city
from kerbflow.functions.times import week_start
from kerbflow.runtime import materialize_with_metrics
from kerbflow.schemas import AIRPORTS, CITY, FLIGHT, WEATHER
from kerbflow.sources.inputs import read_table, read_tables
from kerbflow.sources.outputs import write_output

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
MEASURES = ("temperature", "feels_like", "wind_speed")

# This many counters keep the count error below 0.025% of all rows. A 0.15% threshold therefore includes
# every origin with a share of at least 0.2% and none below 0.1%.
HEAVY_HITTER_COUNTERS = 24_000
HEAVY_HITTER_MIN_SHARE = 0.0015
SKETCH_MERGE_BUCKETS = 256


def daily_flight_sketches(flight: DataFrame, airports: DataFrame) -> DataFrame:
    """Count `arrivals` with a flight number and build a HyperLogLog `sketch` of those numbers, per city and day."""
    valid_flights = flight.filter(
        col("flight_num").isNotNull() & col("arrival_time").isNotNull()
    )
    # Hash the flight numbers first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("flight_num"), DISTINCT_PRECISION)
    return (
        valid_flights.join(filter_airports_with_city(airports), "arrival_icao")
        .groupBy("city_id", col("arrival_time").cast("date").alias("arrival_date"))
        .agg(count("*").alias("arrivals"), sketch.alias("sketch"))
    )


def merge_flight_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct flight numbers per city and week, per city and overall."""
    merge_aggs = F.sum("arrivals").alias("arrivals"), hll_union_agg("sketch").alias(
        "sketch"
    )
    weekly = sketches.groupBy(
        "city_id", week_start(col("arrival_date")).alias("week_start")
    ).agg(*merge_aggs)
    grain = (
        when(grouping("city_id") == 1, "total")
        .when(grouping("week_start") == 1, "city")
        .otherwise("city_week")
    )
    rollup = weekly.rollup("city_id", "week_start").agg(
        grain.alias("grain"), *merge_aggs
    )
    return rollup.select(
        "grain",
        "city_id",
        "week_start",
        "arrivals",
        hll_sketch_estimate("sketch").alias("flight_numbers"),
    )


def approx_distinct_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct flight numbers per city and week from daily sketches, which are written for reuse."""
    sketches = daily_flight_sketches(*read_tables(spark, data_dir, FLIGHT, AIRPORTS))
    return merge_flight_sketches(
        write_output(sketches, output_dir, "daily_flight_sketches")
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and wind speed quantiles per country over the full history."""
    weather, city = read_tables(spark, data_dir, WEATHER, CITY)
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n"),
            percentile_approx(name, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in MEASURES
    ]
    per_country = (
        weather.join(city, "city_id")
        .groupBy("country")
        .agg(array(*summaries).alias("summaries"))
    )
    per_measure = per_country.select("country", inline("summaries")).filter(
        col("n") > 0
    )
    return per_measure.select(
        "country",
        "measure",
        "n",
        *(col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def approx_frequent_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find origin airports that account for at least 0.2% of known-origin arrivals, with estimated flight counts."""
    origins = read_table(spark, data_dir, FLIGHT).filter(
        is_airport_code("departure_icao")
    )
    # Bucket the partial sketches so that no single reducer has to merge one from every input split.
    merged = origins.groupBy(spark_partition_id() % SKETCH_MERGE_BUCKETS).agg(
        count("*").alias("flights"),
        expr(
            f"approx_top_k(departure_icao, {HEAVY_HITTER_COUNTERS}, {HEAVY_HITTER_COUNTERS})"
        ).alias("counters"),
    )
    merged, metrics = materialize_with_metrics(
        merged, flights=zeroifnull(F.sum("flights"))
    )
    counters = merged.select(inline("counters")).toDF("departure_icao", "flights")
    estimates = counters.groupBy("departure_icao").agg(
        F.sum("flights").alias("flights")
    )
    return estimates.filter(
        col("flights") >= HEAVY_HITTER_MIN_SHARE * metrics["flights"]
    )
