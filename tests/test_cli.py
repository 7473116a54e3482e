"""Test the CLI end to end, from ingesting landed files to querying a report."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from kerbflow.cli import main, get_job_summary
from kerbflow.jobs import JOBS
from tests.documents import block, make_forecast_body, page
from tests.support import march_time, to_sorted_rows, write_inputs


def test_list_prints_every_job(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`: {get_job_summary(job)}" not in readme
    ] == []


def test_run_passes_typed_options_and_saves_output(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "plan_arrival_requests",
            "--data",
            awkward_dir,
            "--option",
            "run_date=2025-02-28",
            "--save",
            f"{tmp_path}/out",
        ],
        spark,
    )
    assert set(
        to_sorted_rows(spark.read.parquet(f"{tmp_path}/out").select("window_start"))
    ) == {(march_time("01 08:00"),)}


def test_run_accepts_city_names_as_option(spark, tmp_path, capsys):
    main(
        [
            "run",
            "plan_page_requests",
            "--data",
            write_inputs(tmp_path),
            "--option",
            'also_wanted=["Port Esk"]',
        ],
        spark,
    )
    assert "https://pages.example.org/wiki/Port%20Esk" in capsys.readouterr().out


def test_unknown_option_error_lists_valid_options(spark, awkward_dir):
    with pytest.raises(SystemExit, match="it has: radius_km, k"):
        main(
            [
                "run",
                "top_airports_per_city",
                "--data",
                awkward_dir,
                "--option",
                "radius=3",
            ],
            spark,
        )


def test_json_lines_are_ingested_streamed_and_queried(spark, tmp_path, capsys):
    history_dir = write_inputs(
        tmp_path / "history",
        city=[(1, "Aldo", None, None, None)],
        airports=[("AAAA", 1)],
        flight=[(1, "XX 1", None, march_time("28 10:00"), "AAAA", None)],
    )
    warehouse_dir = f"{tmp_path}/warehouse"
    landing_dir = f"{tmp_path}/landed"
    main(
        [
            "daily",
            "--data",
            history_dir,
            "--warehouse",
            warehouse_dir,
            "--run-id",
            "setup",
            "--stop-after",
            "cities",
        ],
        spark,
    )

    for feed in ("forecast", "airport", "arrival"):
        (tmp_path / "lines" / feed).mkdir(parents=True)
    body = make_forecast_body(block("28 09:00", outlook="sleet"))
    record = {
        "response_id": 1,
        "request_key": "1",
        "fetched_at": "2025-03-27 10:00:00",
        "status": 200,
        "body": body,
    }
    (tmp_path / "lines/forecast/a.json").write_text(json.dumps(record))
    main(
        [
            "ingest",
            "--data",
            f"{tmp_path}/lines",
            "--output",
            f"{tmp_path}/ingested",
            "--deliver-to",
            landing_dir,
        ],
        spark,
    )
    main(
        ["stream", "weather", "--data", landing_dir, "--warehouse", warehouse_dir],
        spark,
    )
    main(
        [
            "sql",
            "--data",
            warehouse_dir,
            "SELECT flight_num || ' meets ' || outlook FROM flight_weather",
        ],
        spark,
    )
    assert "XX 1 meets sleet" in capsys.readouterr().out
