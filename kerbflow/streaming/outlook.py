"""Streaming queries for arrival weather, windowed arrival counts, and changes in the rain forecast."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from kerbflow.analytics.flight_weather import (
    filter_airports_with_city,
    with_nearest_forecast,
)
from kerbflow.extract.arrivals import extract_listings
from kerbflow.extract.forecasts import extract_forecast_blocks
from kerbflow.functions.weather import is_rain_likely
from kerbflow.operators.groups import latest_per_key, union_all
from kerbflow.operators.joins import broadcast_if_small
from kerbflow.runtime import materialize, materialize_with_metrics
from kerbflow.schemas import (
    AIRPORTS,
    ARRIVAL_RESPONSES,
    FLIGHT,
    FORECAST_RESPONSES,
    RECENCY_COLUMNS,
    SOURCE_COLUMN,
    WEATHER,
    DailyPartitioning,
    Table,
)
from kerbflow.sources.changes import merge
from kerbflow.sources.warehouse import CommitInfo, Warehouse
from kerbflow.streaming.runner import Streams, replay

_FLIGHT_COLUMNS = {
    "flight_num": "string",
    "arrival_time": "timestamp_ntz",
    "arrival_icao": "string",
    "city_id": "bigint",
}
_FORECAST_COLUMNS = {
    "city_id": "bigint",
    "forecast_time": "timestamp_ntz",
    "outlook": "string",
    "temperature": "double",
    "rain_prob": "double",
}

NEWEST_FORECASTS = Table(
    "newest_forecasts",
    _FORECAST_COLUMNS,
    natural_key=WEATHER.natural_key,
    layout=WEATHER.layout,
    clustering=WEATHER.clustering,
    tracks_source=True,
)
ARRIVAL_BOARD = Table(
    "arrival_board",
    {**_FLIGHT_COLUMNS, **_FORECAST_COLUMNS},
    natural_key=FLIGHT.natural_key,
    layout=FLIGHT.layout,
    clustering=("city_id", "arrival_time"),
)
ARRIVAL_WINDOWS = Table(
    "arrival_windows",
    {
        "city_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "arrivals": "bigint",
    },
    natural_key=("city_id", "window_start"),
    layout=DailyPartitioning("window_start", "window_date"),
)

# One row per forecast block. `alert` is null while its first and latest forecasts agree on whether rain is likely.
RAIN_TURNS = Table(
    "rain_turns",
    {
        "city_id": "bigint",
        "forecast_time": "timestamp_ntz",
        "alert": "string",
        "first_rain_prob": "double",
        "last_rain_prob": "double",
        "last_fetched_at": "timestamp_ntz",
    },
    natural_key=WEATHER.natural_key,
    layout=WEATHER.layout,
    clustering=WEATHER.clustering,
)


def follow_arrival_weather(streams: Streams) -> StreamingQuery:
    """Maintain `arrival_board`: every listed flight joined to the latest version of its nearest forecast.

    A stream-stream join cannot update rows it has already emitted, so both streams feed one sink. The sink upserts
    the forecasts, then joins them to new flights and to stored flights in the cities and days with a new forecast.
    """
    streams.warehouse.recover(NEWEST_FORECASTS)
    forecasts = extract_forecast_blocks(streams.read(FORECAST_RESPONSES)).select(
        *_FORECAST_COLUMNS, struct(*RECENCY_COLUMNS).alias(SOURCE_COLUMN)
    )
    updates = _read_flight_keys(streams).unionByName(
        forecasts, allowMissingColumns=True
    )
    return streams.start(
        ARRIVAL_BOARD, updates, lambda batch_df, _: _update_board(streams, batch_df)
    )


def follow_arrival_windows(streams: Streams) -> StreamingQuery:
    """Maintain `arrival_windows`: distinct flight counts per city in three-hour windows that slide every hour.

    New flights are pre-aggregated per airport before joining the airports table. A stateful stream would
    otherwise have to broadcast that table or accept a skewed join, with all of a hub's flights in one task.
    """

    def count_arrivals(flights: DataFrame) -> DataFrame:
        airport_counts = flights.groupBy(
            "arrival_icao", window("arrival_time", "3 hours", "1 hour")
        ).count()
        counts_with_city = airport_counts.join(
            filter_airports_with_city(streams.stored(AIRPORTS)), "arrival_icao"
        )
        return counts_with_city.select("city_id", "window.*", "count").toDF(
            *ARRIVAL_WINDOWS.columns
        )

    def merge_counts(batch_counts: DataFrame, days: list[str], step: str) -> CommitInfo:
        combined_counts = streams.warehouse.read(ARRIVAL_WINDOWS, days).unionByName(
            batch_counts
        )
        totals = combined_counts.groupBy("city_id", "window_start", "window_end").agg(
            F.sum("arrivals").alias("arrivals")
        )
        return streams.warehouse.replace(ARRIVAL_WINDOWS, totals, days, step=step)

    return streams.accumulate(
        ARRIVAL_WINDOWS,
        _read_flight_keys(streams).distinct(),
        count_arrivals,
        merge_counts,
    )


def follow_rain_alerts(streams: Streams) -> StreamingQuery:
    """Maintain `rain_turns`: each forecast block's first and last rain probability, by fetch time, not ingestion time."""
    forecasts = extract_forecast_blocks(streams.read(FORECAST_RESPONSES)).filter(
        col("rain_prob").isNotNull()
    )
    forecast_version = struct(*RECENCY_COLUMNS, "rain_prob")
    first_and_last = forecasts.groupBy(*WEATHER.natural_key).agg(
        F.min(forecast_version).alias("first"), F.max(forecast_version).alias("last")
    )
    was_rainy = is_rain_likely("first.rain_prob")
    is_rainy = is_rain_likely("last.rain_prob")
    rain_changes = first_and_last.select(
        *WEATHER.natural_key,
        when(is_rainy & ~was_rainy, "turned_wet")
        .when(was_rainy & ~is_rainy, "turned_dry")
        .alias("alert"),
        col("first.rain_prob").alias("first_rain_prob"),
        col("last.rain_prob").alias("last_rain_prob"),
        col("last.fetched_at").alias("last_fetched_at"),
    )
    return streams.keep(RAIN_TURNS, rain_changes)


def rain_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the forecast blocks that currently have a rain alert."""
    return warehouse.read(RAIN_TURNS).filter(col("alert").isNotNull())


def stream_arrival_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw arrivals and forecasts, and return the arrival board with each flight's latest forecast."""
    return replay(
        spark, data_dir, [ARRIVAL_RESPONSES, FORECAST_RESPONSES], follow_arrival_weather
    ).read(ARRIVAL_BOARD)


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw arrivals, and return each city's counts in sliding three-hour windows."""
    return replay(spark, data_dir, [ARRIVAL_RESPONSES], follow_arrival_windows).read(
        ARRIVAL_WINDOWS
    )


def stream_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw forecasts, and return the blocks that changed between rainy and dry since their first forecast."""
    return rain_alerts(
        replay(spark, data_dir, [FORECAST_RESPONSES], follow_rain_alerts)
    )


def _read_flight_keys(streams: Streams) -> DataFrame:
    return (
        extract_listings(streams.read(ARRIVAL_RESPONSES))
        .select(*FLIGHT.natural_key)
        .dropna()
    )


def _update_board(streams: Streams, batch_df: DataFrame) -> None:
    warehouse = streams.warehouse
    arrival_time = col("arrival_time")
    forecast_time = col("forecast_time")
    updates, batch_metrics = materialize_with_metrics(
        latest_per_key(
            batch_df, [*FLIGHT.natural_key, *WEATHER.natural_key], [SOURCE_COLUMN]
        ),
        blocks=count(forecast_time),
        block_days=collect_set(forecast_time.cast("date")),
        flight_days=collect_set(arrival_time.cast("date")),
    )
    merge(
        warehouse,
        NEWEST_FORECASTS,
        updates.filter(forecast_time.isNotNull()),
        _to_partition_values(batch_metrics["block_days"]),
        batch_metrics["blocks"],
    )

    # A forecast can also match flights on the previous or next day.
    affected_days = {
        *batch_metrics["flight_days"],
        *_expand_to_adjacent_days(batch_metrics["block_days"]),
    }
    if affected_days:
        updated_cities = broadcast_if_small(
            updates.filter(forecast_time.isNotNull()).select("city_id").distinct(),
            batch_metrics["blocks"],
        )
        existing_flights = warehouse.read(
            ARRIVAL_BOARD, _to_partition_values(affected_days)
        ).join(updated_cities, "city_id", "left_semi")
        flight_keys = union_all(
            df.select(*FLIGHT.natural_key)
            for df in (existing_flights, updates.filter(arrival_time.isNotNull()))
        )
        flights, flight_metrics = materialize_with_metrics(
            flight_keys.distinct().join(
                filter_airports_with_city(streams.stored(AIRPORTS)), "arrival_icao"
            ),
            size=count("*"),
            days=collect_set(arrival_time.cast("date")),
        )
        cities = broadcast_if_small(
            flights.select("city_id").distinct(), flight_metrics["size"]
        )
        forecasts = warehouse.read(
            NEWEST_FORECASTS,
            _to_partition_values(_expand_to_adjacent_days(flight_metrics["days"])),
        )
        flights_with_forecast = materialize(
            with_nearest_forecast(
                flights, forecasts.join(cities, "city_id", "left_semi")
            )
        )
        merge(
            warehouse,
            ARRIVAL_BOARD,
            flights_with_forecast,
            _to_partition_values(flight_metrics["days"]),
            flight_metrics["size"],
        )


def _expand_to_adjacent_days(days: Iterable[date]) -> set[date]:
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _to_partition_values(days: Iterable[date]) -> list[str]:
    return [day.isoformat() for day in days]
