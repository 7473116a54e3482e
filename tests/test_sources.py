"""Test landing files, the catalog, JDBC and the archive. The truncated line and the password are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from kerbflow.extract.responses import FORECASTS, select_feed_responses, route_responses
from kerbflow.jobs import JOBS
from kerbflow.loads.live_view import lasting_weather_view
from kerbflow.operators.constraints import ConstraintViolation
from kerbflow.schemas import CITY, FLIGHT
from kerbflow.sources.archive import FLIGHT_ARCHIVE, append_day, replace_day
from kerbflow.sources.catalog import create_schema, recreate_database
from kerbflow.sources.landing import ingest_response_folders, read_page_folder
from tests.support import (
    assert_same_rows,
    march_time,
    data_files,
    make_df,
    to_sorted_rows,
    write_inputs,
)


def test_page_files_are_read_whole(spark, tmp_path):
    pages = {1: "﻿<p>Ёлка\r\n\n  </p>\n", 2**40: "x" * 3_000_000}
    for page_id, html in pages.items():
        (tmp_path / f"{page_id}.html").write_bytes(html.encode())
    (tmp_path / "notes.txt").write_text("not a page")
    assert to_sorted_rows(read_page_folder(spark, str(tmp_path))) == [
        (page_id, html, len(html.encode())) for page_id, html in pages.items()
    ]


def test_ingest_preserves_responses_and_quarantines_truncated_lines(spark, tmp_path):
    bodies = [None, "", '{"broken": "ü\n ']
    lines = [
        json.dumps(
            {
                "response_id": n,
                "request_key": "7",
                "fetched_at": "2025-03-30 02:30:00.000001",
                "status": 200,
                "body": body,
            }
        )
        for n, body in enumerate(bodies)
    ]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "a.json").write_text(
        "\n".join([*lines, lines[2], lines[1][:-1]])
    )
    responses = ingest_response_folders(
        spark, {"forecast": str(tmp_path / "landed")}, str(tmp_path / "out")
    )

    fetched_at = march_time("30 02:30:00.000001")
    assert to_sorted_rows(responses) == [
        ("forecast", n, "7", fetched_at, 200, body, 1 + (n == 2))
        for n, body in enumerate(bodies)
    ]
    assert to_sorted_rows(select_feed_responses(responses, FORECASTS)) == [
        (n, 7, fetched_at, 200, body) for n, body in enumerate(bodies)
    ]
    assert (tmp_path / "out/responses/feed=forecast/fetch_date=2025-03-30").is_dir()
    [(feed, file_name, line, _)] = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/torn_lines"))
    )
    assert (feed, line) == ("forecast", lines[1][:-1]) and file_name.endswith("/a.json")


def test_rejected_responses_are_written_to_separate_partition_with_bodies(
    spark, tmp_path
):
    responses = [
        (1, 1, march_time("27 10:00"), 200, '{"list": []}'),
        (2, 1, march_time("27 10:00"), 200, "<h1>"),
    ]
    route_responses(
        spark,
        write_inputs(tmp_path / "in", forecast_responses=responses),
        str(tmp_path),
    )
    for route, (*_, body) in zip(("usable", "rejected"), responses):
        assert to_sorted_rows(
            spark.read.parquet(f"{tmp_path}/routed_responses/route={route}").select(
                "body"
            )
        ) == [(body,)]


def test_database_is_recreated_without_deleting_existing_files(
    spark, awkward_dir, tmp_path
):
    first_result = to_sorted_rows(
        create_schema(spark, awkward_dir, str(tmp_path / "first"), "planning")
    )
    files = data_files(tmp_path / "first")
    spark.sql("CREATE VIEW planning.leftover AS SELECT 1 AS one")
    assert (
        to_sorted_rows(
            create_schema(spark, awkward_dir, str(tmp_path / "second"), "planning")
        )
        == first_result
    )
    assert not spark.catalog.tableExists("planning.leftover")
    assert data_files(tmp_path / "first") == files


@pytest.mark.parametrize(
    "name", ["create_schema", "city_block_demand", "correct_temperature_forecasts"]
)
def test_rerun_replaces_previous_output(spark, awkward_dir, tmp_path, name):
    first_result = to_sorted_rows(JOBS[name](spark, awkward_dir, str(tmp_path)))
    files = data_files(tmp_path)
    assert_same_rows(JOBS[name](spark, awkward_dir, str(tmp_path)), first_result)
    assert not files.keys() & data_files(tmp_path).keys() and not data_files(
        tmp_path / "_staging"
    )
    assert len(data_files(tmp_path / "_retired")) == len(files)


@pytest.mark.parametrize("name", ["create_schema", "city_block_demand"])
def test_externally_created_folder_is_not_replaced(spark, awkward_dir, tmp_path, name):
    (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        JOBS[name](spark, awkward_dir, str(tmp_path))


def test_duplicate_check_distinguishes_ids_sharing_bitmap_word_or_bit(spark, tmp_path):
    ids = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 2**32, 2**63 - 1]
    cities = make_df(
        spark,
        CITY,
        [(city_id, "Aldo", None, None, None) for city_id in (*ids, -1, -1, 63)],
    )
    with pytest.raises(ConstraintViolation, match="city: 3 rows"):
        recreate_database(spark, "unsound", str(tmp_path), {CITY: cities})


def test_externally_created_database_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE accounting")
    with pytest.raises(PermissionError):
        recreate_database(spark, "accounting", str(tmp_path), {})


@pytest.mark.parametrize(
    "keys", [[(1, "Aldo"), (1, "Esk")], [(1, None)], [(None, "Aldo")]]
)
def test_constraint_violations_abort_database_creation(spark, tmp_path, keys):
    with pytest.raises(ConstraintViolation):
        recreate_database(
            spark,
            "unsound",
            str(tmp_path),
            {CITY: make_df(spark, CITY, [(*key, None, None, None) for key in keys])},
        )
    assert not spark.catalog.databaseExists("unsound")


def test_archive_writes_modify_only_target_partition(spark, warehouse):
    def make_flights_df(*rows):
        return make_df(
            spark,
            FLIGHT,
            [
                (n, "XX 1", None, time and march_time(time), "AAAA", None)
                for n, time in rows
            ],
        )

    warehouse.create(
        FLIGHT_ARCHIVE, make_flights_df((1, "29 23:59:59.999999"), (2, None))
    )
    original_files = data_files(warehouse.folder.root)
    append_day(
        warehouse,
        make_flights_df((3, "30 00:00"), (4, "30 02:30"), (5, "31 00:00")),
        date(2025, 3, 30),
    )
    assert to_sorted_rows(warehouse.read(FLIGHT_ARCHIVE).select("flight_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    replace_day(warehouse, make_flights_df((4, "30 02:30")), date(2025, 3, 30))
    assert to_sorted_rows(warehouse.read(FLIGHT_ARCHIVE).select("flight_id")) == [
        (1,),
        (2,),
        (4,),
    ]
    assert original_files.items() <= data_files(warehouse.folder.root).items()
