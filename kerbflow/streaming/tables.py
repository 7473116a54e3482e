"""Streaming jobs that incrementally update the weather, flight and city facts tables.

The weather and flight streams are stateless. Each stored row records its source feed item, so late or replayed
items can be distinguished from newer ones using the target table alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbflow.extract.pages import get_latest_facts
from kerbflow.loads.flights import merge_arrivals
from kerbflow.loads.weather import merge_forecasts
from kerbflow.schemas import (
    AIRPORTS,
    ARRIVAL_RESPONSES,
    CITY,
    CITY_PAGES,
    FLIGHT,
    FORECAST_RESPONSES,
    WEATHER,
    Table,
)
from kerbflow.streaming.runner import Streams, replay

CITY_FACTS = Table(
    "city_facts",
    {
        "city_name": "string",
        "page_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "country": "string",
        "latitude": "double",
        "longitude": "double",
        "population_size": "decimal(10,2)",
        "timestamp_population": "int",
    },
    natural_key=("city_name",),
    clustering=("city_name",),
)


def follow_forecasts(streams: Streams) -> StreamingQuery:
    """Merge forecast responses into the weather table as they land."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_forecasts(streams.warehouse, batch_df, streams.stored(CITY))

    return streams.start(WEATHER, streams.read(FORECAST_RESPONSES), merge_batch)


def follow_arrivals(streams: Streams) -> StreamingQuery:
    """Merge arrival responses into the flight table as they land. Flights without a number are quarantined."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_arrivals(
            streams.warehouse,
            batch_df,
            streams.stored(AIRPORTS),
            streams.stored(CITY),
            numbered_only=True,
        )

    return streams.start(FLIGHT, streams.read(ARRIVAL_RESPONSES), merge_batch)


def follow_pages(streams: Streams) -> StreamingQuery:
    """Upsert the facts from each city's latest page into `city_facts`."""
    return streams.keep(CITY_FACTS, get_latest_facts(streams.read(CITY_PAGES)))


def stream_weather_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed forecasts into the weather table, and return the table."""
    return replay(
        spark, data_dir, [FORECAST_RESPONSES], follow_forecasts, stored=[WEATHER]
    ).read(WEATHER)


def stream_flight_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed arrivals into the flight table, and return the table."""
    return replay(
        spark, data_dir, [ARRIVAL_RESPONSES], follow_arrivals, stored=[FLIGHT]
    ).read(FLIGHT)


def stream_city_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages, and return the latest facts for each city."""
    return replay(spark, data_dir, [CITY_PAGES], follow_pages).read(CITY_FACTS)
