"""Join flight arrivals to weather forecasts.

The join key is the `city_id` of the arrival airport; the flight table's denormalized `city_name` is not used.
Arrival times are local and forecast times are UTC. They are compared without time zone conversion, except in
`nearest_weather_zoned`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col

from kerbflow.extract.arrivals import flatten_arrivals
from kerbflow.extract.forecasts import extract_forecast_blocks
from kerbflow.extract.responses import FORECASTS, read_landed_responses
from kerbflow.functions.times import round_to_interval, seconds_between
from kerbflow.functions.weather import FORECAST_INTERVAL
from kerbflow.functions.zones import is_zone_name, to_utc
from kerbflow.operators.joins import skew_join
from kerbflow.operators.temporal import (
    as_of_join,
    band_join,
    bracket_join,
    nearest_join,
)
from kerbflow.runtime import run_concurrently, materialize
from kerbflow.schemas import AIRPORT_CATALOGUE, AIRPORTS, FLIGHT, WEATHER
from kerbflow.sources.inputs import read_table, read_tables

# Maximum time difference between an arrival and a matching forecast: half a forecast interval.
MAX_FORECAST_GAP = FORECAST_INTERVAL / 2

VIEW = "flight_weather"


def filter_airports_with_city(airports: DataFrame) -> DataFrame:
    """Return airports with a non-null `city_id`."""
    return airports.filter(col("city_id").isNotNull())


def with_nearest_forecast(
    arrivals: DataFrame, weather: DataFrame, time_col: str = "arrival_time"
) -> DataFrame:
    """Left join each arrival to its city's forecast nearest to `time_col`, within `MAX_FORECAST_GAP`."""
    tie_breakers = [asc("weather_id")] if "weather_id" in weather.columns else []
    return nearest_join(
        arrivals,
        weather,
        ["city_id"],
        time_col,
        "forecast_time",
        MAX_FORECAST_GAP,
        tie_breakers,
    )


def city_arrival_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose arrival airport maps to a city, each with its nearest forecast."""
    flight, airports, weather = read_tables(spark, data_dir, FLIGHT, AIRPORTS, WEATHER)
    return with_nearest_forecast(
        flight.drop("city_name").join(
            filter_airports_with_city(airports), "arrival_icao"
        ),
        weather,
    )


def register_flight_weather_view(
    flight: DataFrame, airports: DataFrame, weather: DataFrame, name: str = VIEW
) -> None:
    """Register a temporary view of flight-forecast pairs within `MAX_FORECAST_GAP`."""
    pairs = band_join(
        flight.join(airports, "arrival_icao"),
        weather,
        ["city_id"],
        "arrival_time",
        "forecast_time",
        MAX_FORECAST_GAP,
    )
    keys = [
        "flight_id",
        "weather_id",
        "city_id",
        "flight_num",
        "arrival_icao",
        "arrival_time",
        "forecast_time",
    ]
    pairs.select(*keys, _gap_seconds(), *WEATHER.value_columns).createOrReplaceTempView(
        name
    )


def flight_weather_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to every forecast for its city within 90 minutes of arrival."""
    register_flight_weather_view(
        *read_tables(spark, data_dir, FLIGHT, AIRPORTS, WEATHER)
    )
    return spark.sql(f"SELECT * FROM {VIEW}")


def nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each flight to its city's nearest forecast within 90 minutes, preferring the earlier on a tie."""
    flight, airports, weather = read_tables(spark, data_dir, FLIGHT, AIRPORTS, WEATHER)
    matched = with_nearest_forecast(
        flight.join(airports, "arrival_icao", "left"), weather
    )
    keys = ["flight_id", "city_id", "arrival_time", "weather_id", "forecast_time"]
    return matched.select(*keys, _gap_seconds(), *WEATHER.value_columns)


def nearest_weather_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each flight to its nearest forecast after converting local arrival times to UTC."""
    flight, airports, weather, catalogue = read_tables(
        spark, data_dir, FLIGHT, AIRPORTS, WEATHER, AIRPORT_CATALOGUE
    )
    time_zones = (
        catalogue.filter(is_zone_name(spark, "time_zone"))
        .groupBy(col("icao").alias("arrival_icao"))
        .agg(F.min("time_zone").alias("time_zone"))
    )
    local_time = col("arrival_time")
    arrivals = skew_join(
        flight.join(airports, "arrival_icao", "left"),
        time_zones,
        ["arrival_icao"],
        "left",
    )
    arrivals = arrivals.withColumn(
        "arrival_utc", coalesce(to_utc(local_time, col("time_zone")), local_time)
    )
    matched = with_nearest_forecast(arrivals, weather, "arrival_utc")
    return matched.select(
        "flight_id",
        "time_zone",
        "arrival_utc",
        "weather_id",
        "forecast_time",
        "rain_prob",
    )


def interpolated_arrival_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate temperature and rain probability between the forecasts before and after each arrival."""
    flight, airports, weather = read_tables(spark, data_dir, FLIGHT, AIRPORTS, WEATHER)
    measures = ["temperature", "rain_prob"]
    forecasts = weather.select(
        "city_id", "forecast_time", "weather_id", *measures
    ).dropna(subset=measures)
    arrivals = flight.join(airports, "arrival_icao")
    bracketed = bracket_join(
        arrivals,
        forecasts,
        ["city_id"],
        "arrival_time",
        "forecast_time",
        FORECAST_INTERVAL,
        [asc("weather_id")],
    )

    start = col("before.forecast_time")
    end = col("after.forecast_time")

    def interpolate(measure: str) -> Column:
        start_value, end_value = (
            col(side)[measure].cast("double") for side in ("before", "after")
        )
        return (start_value + (end_value - start_value) * col("progress")).alias(
            measure
        )

    return bracketed.select(
        "flight_id",
        "city_id",
        start.alias("time_before"),
        end.alias("time_after"),
        *map(interpolate, measures),
    )


def forecast_known_at_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival to the latest forecast as of its fetch time, avoiding look-ahead bias."""
    listings = flatten_arrivals(spark, data_dir).join(
        filter_airports_with_city(read_table(spark, data_dir, AIRPORTS)), "arrival_icao"
    )
    block_time = round_to_interval(col("arrival_time"), FORECAST_INTERVAL).alias(
        "forecast_time"
    )
    common_cols = ["response_id", "position", "city_id", "fetched_at"]
    blocks = extract_forecast_blocks(read_landed_responses(spark, data_dir, FORECASTS))
    arrivals, forecasts = run_concurrently(
        spark,
        [
            lambda: materialize(listings.select(*common_cols, block_time)).dropna(
                subset="forecast_time"
            ),
            lambda: materialize(
                blocks.select(*common_cols, "forecast_time", "temperature", "rain_prob")
            ),
        ],
    )
    matched = as_of_join(
        arrivals,
        forecasts,
        WEATHER.natural_key,
        "fetched_at",
        ["response_id", "position"],
        "known",
    )
    return matched.select(
        "response_id",
        "position",
        "city_id",
        col("forecast_time").alias("block_time"),
        col("known.response_id").alias("forecast_response_id"),
        col("known.fetched_at").alias("forecast_fetched_at"),
        "known.temperature",
        "known.rain_prob",
    )


def _gap_seconds() -> Column:
    return seconds_between(col("forecast_time"), col("arrival_time")).alias(
        "gap_seconds"
    )
