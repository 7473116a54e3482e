"""HTTP request plans for the fetchers. This module sends no requests, and its output contains no credentials."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    format_string,
    from_json,
    inline,
    lit,
    replace,
    struct,
    to_json,
    zeroifnull,
)

from kerbflow.extract.airports import read_discovered_airports
from kerbflow.extract.responses import (
    AIRPORT_SEARCHES,
    ARRIVALS,
    FORECASTS,
    HTTP_NO_CONTENT,
    Feed,
    read_landed_responses,
    with_document,
)
from kerbflow.functions.text import percent_encode
from kerbflow.functions.times import next_day_window
from kerbflow.operators.groups import union_all
from kerbflow.schemas import AIRPORTS, CITY, CITY_LIST, CITY_PAGES
from kerbflow.sources.inputs import read_table, read_tables, seed_cities

PAGE_BASE = "https://pages.example.org/wiki/"
FORECAST_HOST = "https://forecast.example.org"
AIR_HOST = "https://air.example.org"

# Used when the caller provides no run date. The system clock is never read.
DEFAULT_RUN_DATE = date(2025, 3, 31)

# The fixed query parameters of the three services.
FORECAST_PARAMETERS = "units=metric"
SEARCH_PARAMETERS = "radiusKm=50&limit=10&withFlightInfoOnly=false"
ARRIVAL_PARAMETERS = (
    "withLeg=true&direction=Arrival&withCancelled=true&withCodeshared=true"
    "&withCargo=true&withPrivate=true&withLocation=false"
)


def plan_page_requests(
    spark: SparkSession,
    data_dir: str,
    base_url: str = PAGE_BASE,
    also_wanted: Sequence[str] = (),
) -> DataFrame:
    """Build page requests from the manually maintained city list, flagging cities already stored or fetched."""
    city_list, city, pages = read_tables(spark, data_dir, CITY_LIST, CITY, CITY_PAGES)
    requested_cities = city_list.unionByName(seed_cities(spark, also_wanted))
    sources = {
        "listed": requested_cities,
        "stored": city,
        "fetched": pages.filter(col("html").isNotNull()),
    }
    tagged_cities = union_all(
        df.select("city_name", lit(source).alias("seen"))
        for source, df in sources.items()
    )
    city_name = col("city_name")
    source = col("seen")
    requests = (
        tagged_cities.filter(city_name != "")
        .groupBy(city_name)
        .agg(
            concat(lit(base_url), percent_encode(city_name)).alias("url"),
            count_if(source == "listed").alias("times_listed"),
            bool_or(source == "stored").alias("is_stored"),
            bool_or(source == "fetched").alias("has_page"),
        )
    )
    return requests.filter(col("times_listed") > 0)


def plan_location_requests(
    spark: SparkSession,
    data_dir: str,
    forecast_host: str = FORECAST_HOST,
    air_host: str = AIR_HOST,
) -> DataFrame:
    """Build the forecast and airport search requests for every stored city that has coordinates."""
    services = (
        (FORECASTS, f"{forecast_host}/forecast", FORECAST_PARAMETERS),
        (AIRPORT_SEARCHES, f"{air_host}/airports/search/location", SEARCH_PARAMETERS),
    )
    location_query = format_string(
        "?lat=%s&lon=%s&",
        col("latitude").cast("string"),
        col("longitude").cast("string"),
    )
    requests = [
        struct(
            lit(feed.name).alias("feed"),
            concat(lit(endpoint), location_query, lit(parameters)).alias("url"),
        )
        for feed, endpoint, parameters in services
    ]
    return _read_geocoded_cities(spark, data_dir).select(
        "city_id", inline(array(*requests))
    )


def plan_arrival_requests(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    air_host: str = AIR_HOST,
) -> DataFrame:
    """Build one request per discovered airport for arrivals from 08:00 to 20:00 on the day after `run_date`."""
    window_start, window_end = next_day_window(lit(run_date))
    formatted_bounds = (
        replace(bound.cast("string").substr(1, 16), lit(" "), lit("T"))
        for bound in (window_start, window_end)
    )
    endpoint = concat_ws(
        "/", lit(f"{air_host}/flights/airports/icao"), "arrival_icao", *formatted_bounds
    )
    return read_discovered_airports(spark, data_dir, "arrival_icao").withColumns(
        {
            "window_start": window_start,
            "window_end": window_end,
            "url": concat(endpoint, lit(f"?{ARRIVAL_PARAMETERS}")),
        }
    )


def plan_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily forecast and arrival requests that failed on every attempt or were never sent."""
    forecast_retries = _find_unanswered_requests(
        spark, data_dir, FORECASTS, _read_geocoded_cities(spark, data_dir)
    )
    return forecast_retries.unionByName(
        _find_unanswered_requests(
            spark, data_dir, ARRIVALS, read_table(spark, data_dir, AIRPORTS)
        )
    )


def _read_geocoded_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CITY).filter(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    )


def _find_unanswered_requests(
    spark: SparkSession, data_dir: str, feed: Feed, entities: DataFrame
) -> DataFrame:
    """Return the expected requests that have no successful response.

    One request is expected per entity for each date on which the feed ran. Only those dates are collected to the driver.
    """
    run_date = col("fetched_at").cast("date").alias("run_date")
    run_dates_json = (
        read_table(spark, data_dir, feed.table)
        .agg(to_json(collect_set(run_date)))
        .first()[0]
    )
    expected_requests = entities.select(
        feed.key,
        explode(from_json(lit(run_dates_json), "array<date>")).alias("run_date"),
    )
    attempted_requests = (
        with_document(read_landed_responses(spark, data_dir, feed))
        .groupBy(feed.key, run_date)
        .agg(
            bool_or(col("status").eqNullSafe(HTTP_NO_CONTENT) | col("readable")).alias(
                "answered"
            ),
            count_distinct("response_id").alias("attempts"),
            F.max(struct("fetched_at", "response_id", "status"))["status"].alias(
                "last_status"
            ),
        )
    )
    unanswered_requests = expected_requests.join(
        attempted_requests, [feed.key, "run_date"], "left"
    ).filter(~col("answered").eqNullSafe(True))
    return unanswered_requests.select(
        lit(feed.name).alias("feed"),
        col(feed.key).cast("string").alias("request_key"),
        "run_date",
        zeroifnull("attempts").alias("attempts"),
        "last_status",
    )
