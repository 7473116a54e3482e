"""Streams must converge to the same state regardless of input order, duplicates, batching or interruptions."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kerbflow.schemas import (
    AIRPORT_RESPONSES,
    ARRIVAL_RESPONSES,
    CITY_PAGES,
    FLIGHT,
    FORECAST_RESPONSES,
    WEATHER,
)
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming import monitoring, outlook, tables
from kerbflow.streaming.runner import Streams
from tests.documents import make_arrival, block, make_arrivals_body, make_forecast_body
from tests.support import make_arrow_table, march_time, data_files, to_sorted_rows

LANDING_TABLES = (CITY_PAGES, FORECAST_RESPONSES, AIRPORT_RESPONSES, ARRIVAL_RESPONSES)

JOBS = {
    "stream_weather_refresh": (tables.follow_forecasts, WEATHER),
    "stream_flight_refresh": (tables.follow_arrivals, FLIGHT),
    "stream_city_facts": (tables.follow_pages, tables.CITY_FACTS),
    "stream_arrival_weather": (outlook.follow_arrival_weather, outlook.ARRIVAL_BOARD),
    "stream_arrival_windows": (outlook.follow_arrival_windows, outlook.ARRIVAL_WINDOWS),
    "stream_rain_alerts": (outlook.follow_rain_alerts, outlook.RAIN_TURNS),
    "stream_feed_health": (monitoring.follow_feed_health, monitoring.FEED_HEALTH),
    "stream_failure_bursts": (
        monitoring.follow_failure_bursts,
        monitoring.FAILURE_BURSTS,
    ),
}


@pytest.fixture
def streams(warehouse, awkward_dir, tmp_path) -> Streams:
    for table in LANDING_TABLES:
        (tmp_path / table.folder).mkdir()
    return Streams(
        str(tmp_path), warehouse, max_files_per_batch=1, lookup_dir=awkward_dir
    )


def write_landing_file(runner: Streams, table, rows) -> None:
    folder = Path(runner.landing_dir, table.folder)
    temp_file = folder / ".draft"
    pq.write_table(make_arrow_table(table.ddl, rows), temp_file)
    temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def test_late_failure_merges_two_bursts_across_midnight(streams):
    write_landing_file(
        streams,
        ARRIVAL_RESPONSES,
        [
            (1, "AAAA", march_time("27 23:50"), 429, None),
            (2, "AAAA", march_time("28 00:10"), None, None),
        ],
    )
    monitoring.follow_failure_bursts(streams).awaitTermination()
    assert streams.warehouse.read(monitoring.FAILURE_BURSTS).count() == 2
    write_landing_file(
        streams, ARRIVAL_RESPONSES, [(3, "AAAA", march_time("28 00:00"), 502, None)]
    )
    monitoring.follow_failure_bursts(streams).awaitTermination()
    assert to_sorted_rows(streams.warehouse.read(monitoring.FAILURE_BURSTS)) == [
        ("AAAA", march_time("27 23:50"), march_time("28 00:10"), 3, 1)
    ]


def test_table_can_be_rebuilt_from_fresh_checkpoint(streams):
    write_landing_file(
        streams, ARRIVAL_RESPONSES, [(1, "AAAA", march_time("27 10:00"), 429, None)]
    )
    monitoring.follow_failure_bursts(streams).awaitTermination()
    root = Path(streams.warehouse.folder.root)
    for name in ("_checkpoints", monitoring.FAILURE_BURSTS.folder):
        (root / name).rename(root / f"{name}.before")
    monitoring.follow_failure_bursts(streams).awaitTermination()
    assert streams.warehouse.read(monitoring.FAILURE_BURSTS).count() == 1


def test_running_stream_raises_and_clears_alert(streams):
    query = outlook.follow_rain_alerts(
        Streams(streams.landing_dir, streams.warehouse, interval="100 milliseconds")
    )
    try:
        for response_id, (rain_probability, expected) in enumerate(
            [(0.1, []), (0.5, [("turned_wet",)]), (0.2, [])]
        ):
            write_landing_file(
                streams,
                FORECAST_RESPONSES,
                [
                    (
                        response_id,
                        1,
                        march_time("27 10:00"),
                        200,
                        make_forecast_body(block("28 09:00", pop=rain_probability)),
                    )
                ],
            )
            query.processAllAvailable()
            assert (
                to_sorted_rows(outlook.rain_alerts(streams.warehouse).select("alert"))
                == expected
            )
    finally:
        query.stop()


def test_next_day_forecast_updates_flight_on_arrival_board(streams):
    write_landing_file(
        streams,
        ARRIVAL_RESPONSES,
        [
            (
                1,
                "AAAA",
                march_time("27 10:00"),
                200,
                make_arrivals_body(make_arrival("XX 1", "28 23:30")),
            )
        ],
    )
    outlook.follow_arrival_weather(streams).awaitTermination()
    assert to_sorted_rows(
        streams.warehouse.read(outlook.ARRIVAL_BOARD).select("outlook")
    ) == [(None,)]
    write_landing_file(
        streams,
        FORECAST_RESPONSES,
        [
            (
                1,
                1,
                march_time("27 11:00"),
                200,
                make_forecast_body(block("29 00:00", outlook="sleet")),
            )
        ],
    )
    outlook.follow_arrival_weather(streams).awaitTermination()
    assert to_sorted_rows(
        streams.warehouse.read(outlook.ARRIVAL_BOARD).select("outlook")
    ) == [("sleet",)]


def test_empty_batch_writes_nothing(spark, awkward_dir, streams):
    Warehouse.copy_of(spark, awkward_dir, [WEATHER], streams.warehouse.folder.root)
    files_before = data_files(streams.warehouse.folder.root)
    write_landing_file(streams, FORECAST_RESPONSES, [])
    tables.follow_forecasts(streams).awaitTermination()
    assert data_files(streams.warehouse.folder.root) == files_before
