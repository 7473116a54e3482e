"""Extract flight listings from landed arrival responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from kerbflow.extract.airports import read_discovered_airports
from kerbflow.extract.responses import (
    ARRIVALS,
    explode_items_for_audit,
    explode_feed_items,
    read_landed_responses,
    with_columns_evaluated_once,
    with_rejection_reason,
)
from kerbflow.functions.times import (
    LOCAL_TIME_PATTERN,
    next_day_window,
    parse_wall_clock,
)
from kerbflow.functions.variants import is_true, string_value
from kerbflow.operators.constraints import constraint_violation_reason
from kerbflow.operators.groups import latest_per_key
from kerbflow.schemas import FLIGHT, RECENCY_COLUMNS, UNKNOWN_ORIGIN

FLIGHT_COLUMNS = ("flight_num", "departure_icao", "arrival_time", "arrival_icao")
LISTING_COLUMNS = ("response_id", "position", "fetched_at", *FLIGHT_COLUMNS)

# Statuses that determine whether a flight operates.
CANCELLED = "Cancelled"
EXPECTED = "Expected"

# Identifies a flight even if it is rescheduled within the same day.
DAILY_FLIGHT_KEY = ("flight_num", "arrival_icao", "arrival_date")


def extract_listings(responses_df: DataFrame, *detail_columns: str) -> DataFrame:
    """Return one row per flight listing in each valid response, in local wall-clock time.

    `detail_columns` adds any of `airline`, `flight_status`, `is_cargo` and `is_codeshare`.
    """
    detail_exprs = (_detail_columns()[name].alias(name) for name in detail_columns)
    return _with_flight_columns(explode_feed_items(responses_df, ARRIVALS)).select(
        *LISTING_COLUMNS, *detail_exprs
    )


def extract_daily_listings(responses_df: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the listings that have a flight number and an arrival time, with `arrival_date` added."""
    listings_df = extract_listings(responses_df, *detail_columns).dropna(
        subset=["flight_num", "arrival_time"]
    )
    return listings_df.withColumn("arrival_date", col("arrival_time").cast("date"))


def latest_listings(responses_df: DataFrame, *detail_columns: str) -> DataFrame:
    """Return the latest listing for each flight number, arrival airport and date."""
    return latest_per_key(
        extract_daily_listings(responses_df, *detail_columns),
        DAILY_FLIGHT_KEY,
        RECENCY_COLUMNS,
    )


def audit_listings(
    responses_df: DataFrame, require_flight_num: bool = False
) -> DataFrame:
    """Return every listing and failed response with its `reason` for rejection from the flight table, if any."""
    item_reason = (
        when(col("arrival_time").isNull(), "bad_time")
        .when(lit(require_flight_num) & col("flight_num").isNull(), "no_number")
        .otherwise(constraint_violation_reason(FLIGHT, FLIGHT_COLUMNS))
    )
    return with_rejection_reason(
        _with_flight_columns(explode_items_for_audit(responses_df, ARRIVALS)),
        item_reason,
    ).select(*LISTING_COLUMNS, "reason", "raw")


def flatten_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed arrival responses into one typed row per flight listing."""
    return extract_listings(read_landed_responses(spark, data_dir, ARRIVALS)).distinct()


def arrivals_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter listings to arrivals between 08:00 and 20:00 on the day after they were fetched."""
    window_start, window_end = next_day_window(col("fetched_at").cast("date"))
    return flatten_arrivals(spark, data_dir).filter(
        col("arrival_time").between(window_start, window_end)
    )


def arrivals_for_served_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each listing to the names of the cities served by its arrival airport."""
    airport_cities_df = read_discovered_airports(
        spark, data_dir, "arrival_icao", "city_name"
    )
    joined_df = flatten_arrivals(spark, data_dir).join(
        airport_cities_df, "arrival_icao", "left"
    )
    return joined_df.select("response_id", "position", "city_name", *FLIGHT_COLUMNS)


def _with_flight_columns(items_df: DataFrame) -> DataFrame:
    """Add the flight table's columns. The default origin applies only to a missing field, not to a JSON null."""
    origin = col("item.departure.airport.icao")
    arrival_time = parse_wall_clock(
        col("item.arrival.scheduledTime.local").try_cast("string"), LOCAL_TIME_PATTERN
    )
    parsed_df = with_columns_evaluated_once(
        items_df, flight_num=string_value(col("item.number")), arrival_time=arrival_time
    )
    return parsed_df.withColumn(
        "departure_icao",
        when(origin.isNull(), UNKNOWN_ORIGIN).otherwise(string_value(origin)),
    )


def _detail_columns() -> dict[str, Column]:
    return {
        "airline": string_value(col("item.airline.name")),
        "flight_status": string_value(col("item.status")),
        "is_cargo": is_true(col("item.isCargo")),
        "is_codeshare": is_true(col("item.isCodeshare")),
    }
