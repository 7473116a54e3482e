"""Tests for load guarantees: quarantine, stable IDs, idempotency and resuming after a failure."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from kerbflow.analytics.arrivals import aircraft_landings
from kerbflow.loads.backfill import backfill_flights, backfill_weather
from kerbflow.loads.cities import load_population
from kerbflow.loads.daily import run_stages
from kerbflow.quality.audits import superseded_flights
from kerbflow.schemas import FLIGHT, WEATHER
from kerbflow.sources.warehouse import Warehouse
from tests.documents import (
    make_arrival,
    block,
    make_arrivals_body,
    make_forecast_body,
    page,
    search,
)
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    march_time,
    data_files,
    to_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def morning(spark, tmp_path_factory) -> str:
    """Write two days of fetched data for one existing city. City ID 2 refers to a deleted city."""
    first_fetch = march_time("27 10:00")
    second_fetch = march_time("28 10:00")
    arrival_response = (
        1,
        "AAAA",
        first_fetch,
        200,
        make_arrivals_body(
            make_arrival("XX 1", "28 08:05", "NEWO"),
            make_arrival(None, "28 09:00"),
            {"number": "XX 9"},
        ),
    )
    return write_inputs(
        tmp_path_factory.mktemp("morning"),
        city=[(1, "Aldo", "Veloria", None, None)],
        airports=[("GONE", 1)],
        weather=[
            (1, 1, march_time("28 06:00"), "sun", 1.0, 1.0, 1.0, 0.0),
            (2, 1, march_time("28 09:00"), "sun", 1.0, 1.0, 1.0, 0.0),
        ],
        flight=[(7, "XX 1", "OLDO", march_time("28 08:05"), "AAAA", "Elsewhere")],
        city_pages=[
            (1, "Aldo", None, first_fetch, page()),
            (2, "Newby", None, first_fetch, page()),
            (3, "Oster", None, first_fetch, page(geo="1000; 1")),
        ],
        forecast_responses=[
            (
                1,
                1,
                first_fetch,
                200,
                make_forecast_body(
                    block("28 09:00", 5),
                    block("28 09:00", 6, outlook=None),
                    block("28 12:00", 7),
                ),
            ),
            (2, 2, first_fetch, 200, make_forecast_body(block("28 09:00"))),
            (3, 1, second_fetch, 429, "slow down"),
            (
                4,
                1,
                second_fetch,
                200,
                make_forecast_body(block("28 12:00", 8), block("29 12:00", 9)),
            ),
        ],
        airport_responses=[(1, 1, first_fetch, 200, search("AAAA", "FIVES"))],
        arrival_responses=[
            arrival_response,
            arrival_response,
            (
                2,
                "ZZZZ",
                second_fetch,
                200,
                make_arrivals_body(
                    make_arrival("XX 1", "29 08:35"), make_arrival(None, "29 09:00")
                ),
            ),
        ],
    )


@pytest.fixture(scope="module")
def unbroken_run(spark, morning, tmp_path_factory):
    root = tmp_path_factory.mktemp("unbroken")
    run_stages(spark, morning, str(root), "monday")
    return root


def test_rerunning_completed_run_modifies_no_files(spark, morning, unbroken_run):
    files_before = data_files(unbroken_run)
    run_stages(spark, morning, str(unbroken_run), "monday")
    assert data_files(unbroken_run) == files_before


@pytest.mark.parametrize(
    ("backfill", "table", "ledger"),
    [
        (backfill_weather, WEATHER, [(2, 1, 1, 0, 3), (2, 1, 1, 0, 4)]),
        (backfill_flights, FLIGHT, [(1, 1, 0, 1, 1, 2), (1, 0, 1, 0, 1, 4)]),
    ],
)
def test_backfill_resumes_after_crash_with_correct_ledger(
    spark, morning, unbroken_run, tmp_path, stop_while_writing, backfill, table, ledger
):
    stop_while_writing(table)
    with pytest.raises(SimulatedCrash):
        backfill(spark, morning, str(tmp_path))
    for _ in range(2):
        assert [
            row[1:] for row in to_sorted_rows(backfill(spark, morning, str(tmp_path)))
        ] == ledger
    resumed_df, expected_df = (
        Warehouse(spark, str(root)).read(table).drop("city_name")
        for root in (tmp_path, unbroken_run)
    )
    assert to_sorted_rows(resumed_df) == to_sorted_rows(expected_df)


def copy_inputs_with_responses(morning, target_dir, table, rows) -> str:
    """Copy the `morning` inputs to `target_dir` and overwrite one landing table with `rows`."""
    shutil.copytree(morning, target_dir)
    pq.write_table(make_arrow_table(table.ddl, rows), target_dir / table.folder)
    return str(target_dir)
