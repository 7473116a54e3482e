"""Tests for validating and parsing JSON response bodies. The malformed bodies are synthetic."""

from __future__ import annotations

import json

from kerbflow.extract.airports import extract_airports
from kerbflow.extract.arrivals import audit_listings, extract_listings
from kerbflow.extract.forecasts import audit_forecast_blocks, extract_forecast_blocks
from kerbflow.extract.responses import FORECASTS, PLACEHOLDER_ITEM_SCHEMA, with_verdict
from kerbflow.schemas import (
    AIRPORT_RESPONSES,
    ARRIVAL_RESPONSES,
    CITY,
    FORECAST_RESPONSES,
)
from tests.documents import make_arrival, block, make_arrivals_body, make_forecast_body
from tests.support import march_time, make_df, to_sorted_rows

FETCHED_AT = march_time("27 10:00")
ONE_CITY = [(1, "Aldo", None, None, None)]


def test_responses_are_classified_by_status_and_body(spark):
    cases = [
        (None, '{"list": []}', "no_answer"),
        (204, "", "no_content"),
        (429, '{"list": []}', "bad_status"),
        (200, None, "bad_json"),
        (200, "", "bad_json"),
        (200, "null", "bad_json"),
        (200, '[{"list": []}]', "bad_json"),
        (200, '{"list": [', "bad_json"),
        (200, '{"list": []} and more', "bad_json"),
        (200, '{"list": []}]', "bad_json"),
        (200, '{"list": []}, 0]', "bad_json"),
        (200, '{"list": []}{"list": []}', "bad_json"),
        (200, "{'list': []}", "bad_json"),
        (200, '{"list": [NaN]}', "bad_json"),
        (200, '{"list": "[]"}', "no_list"),
        (200, '{"List": []}', "no_list"),
        (200, '{"list": null}', "no_list"),
        (200, '\n {"\\u006cist": [null, 1, {}]}\t', "ok"),
        (200, '{"cnt": 1, "cnt": 2, "list": []}', "ok"),
    ]
    responses_df = make_df(
        spark,
        FORECAST_RESPONSES,
        [(n, 1, FETCHED_AT, status, body) for n, (status, body, _) in enumerate(cases)],
    )
    validated_df = with_verdict(
        responses_df, FORECASTS, PLACEHOLDER_ITEM_SCHEMA
    ).select("response_id", "verdict")
    assert to_sorted_rows(validated_df) == [
        (n, verdict) for n, (_, _, verdict) in enumerate(cases)
    ]


def test_only_invalid_forecast_blocks_are_dropped(spark):
    invalid_overrides = [
        {"weather": []},
        {"weather": [None]},
        {"weather": [{"description": 7}]},
        {"main": {"temp": 1}},
        {"wind": None},
        {"pop": "0.5"},
        {"pop": False},
        {"dt_txt": "2025-02-30 09:00:00"},
        {"dt_txt": "2025-03-28T09:00:00"},
        {"dt_txt": "2025-03-28 09:00:00\n"},
        {"dt_txt": None},
    ]
    two_outlooks = block(
        "28 09:00", temp=4, weather=[{"description": " Rain "}, {"description": 3}]
    )
    body = make_forecast_body(
        two_outlooks,
        *({**block("28 12:00"), **override} for override in invalid_overrides),
        None,
        block("30 02:30", None, None, None),
    )
    responses_df = make_df(spark, FORECAST_RESPONSES, [(1, 1, FETCHED_AT, 200, body)])
    assert to_sorted_rows(
        extract_forecast_blocks(responses_df).drop(
            "response_id", "city_id", "fetched_at"
        )
    ) == [
        (0, march_time("28 09:00"), " Rain ", 4.0, 1.25, 3.5, 0.0),
        (13, march_time("30 02:30"), None, None, 1.25, 3.5, None),
    ]


def test_rejected_records_retain_raw_payload(spark):
    invalid_block = block("28 09:00", wind=None)
    responses_df = make_df(
        spark,
        FORECAST_RESPONSES,
        [
            (
                1,
                1,
                FETCHED_AT,
                200,
                make_forecast_body(invalid_block, block("28 12:00")),
            ),
            (2, 1, FETCHED_AT, 502, "<h1>"),
        ],
    )
    audit_rows = to_sorted_rows(
        audit_forecast_blocks(responses_df, make_df(spark, CITY, ONE_CITY)).select(
            "response_id", "position", "reason", "raw"
        )
    )
    assert [row[:3] for row in audit_rows] == [
        (1, 0, "incomplete"),
        (1, 1, None),
        (2, None, "bad_status"),
    ]
    assert (json.loads(audit_rows[0][3]), audit_rows[1][3], audit_rows[2][3]) == (
        invalid_block,
        None,
        "<h1>",
    )


def test_airport_codes_are_not_normalized(spark):
    body = json.dumps(
        {
            "items": [
                {"icao": "AAAA"},
                {"icao": ""},
                {"icao": None},
                {},
                {"icao": 12},
                {"icao": " aaaaa"},
                {"icao": "AAAA"},
            ]
        }
    )
    responses_df = make_df(
        spark,
        AIRPORT_RESPONSES,
        [(1, 1, FETCHED_AT, 200, body), (2, 99, FETCHED_AT, 200, body)],
    )
    airports_df = extract_airports(responses_df, make_df(spark, CITY, ONE_CITY)).select(
        "position", "arrival_icao", "city_name"
    )
    assert to_sorted_rows(airports_df) == [
        (0, "AAAA", "Aldo"),
        (5, " aaaaa", "Aldo"),
        (6, "AAAA", "Aldo"),
    ]


def test_origin_defaults_only_when_icao_field_is_missing(spark):
    departures = [
        {"airport": {"icao": "ORIG"}},
        None,
        {},
        {"airport": None},
        {"airport": {"icao": None}},
        {"airport": {"icao": 5}},
    ]
    body = make_arrivals_body(
        *(
            make_arrival("XX 1", "28 08:05", departure=departure)
            for departure in departures
        )
    )
    listings_df = extract_listings(
        make_df(spark, ARRIVAL_RESPONSES, [(1, "AAAA", FETCHED_AT, 200, body)])
    )
    assert [
        code
        for _, code in to_sorted_rows(listings_df.select("position", "departure_icao"))
    ] == ["ORIG", "N/D", "N/D", "N/D", None, None]


def test_arrival_times_are_parsed_as_local_time(spark):
    cases = {
        "2025-03-28 08:05+01:00": march_time("28 08:05"),
        "2025-03-28T08:05:07-05:30": march_time("28 08:05:07"),
        "2025-03-30 02:30Z": march_time("30 02:30"),
        "2025-03-28 08:05": march_time("28 08:05"),
        "2025-03-28 24:00": None,
        "2025-03-28 8:05": None,
        "2025-03-28 08:05+0100": None,
        "2025-03-28 08:05:00.5": None,
        "2025-03-28": None,
        "N/D": None,
    }
    body = make_arrivals_body(
        *(
            {"number": "XX 1", "arrival": {"scheduledTime": {"local": text}}}
            for text in cases
        )
    )
    audit_df = audit_listings(
        make_df(spark, ARRIVAL_RESPONSES, [(1, "AAAA", FETCHED_AT, 200, body)])
    )
    expected = [
        (n, time, None if time else "bad_time") for n, time in enumerate(cases.values())
    ]
    assert (
        to_sorted_rows(audit_df.select("position", "arrival_time", "reason"))
        == expected
    )
