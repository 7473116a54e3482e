"""Test temporal joins and sequence operators against brute force."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, when

from kerbflow.functions.times import HOUR, TICK, round_to_interval
from kerbflow.operators.sequences import add_lag_lead, sessionize
from kerbflow.operators.temporal import (
    as_of_join,
    band_join,
    bracket_join,
    nearest_join,
)
from tests.support import (
    assert_same_rows,
    march_time,
    make_df,
    get_query_plan,
    to_sorted_rows,
)

JOIN_TOLERANCE = timedelta(minutes=90)
EVENTS = "event int, key int, time timestamp_ntz"
READINGS = "reading int, key int, read_at timestamp_ntz"


def generate_timeline(
    dice: random.Random, count: int, with_nulls: bool = False
) -> list[tuple]:
    """Generate rows on a three-day, half-hour grid with up to one microsecond of jitter, skewed towards key 1."""
    rows = [
        (
            n,
            dice.choice([1, 1, 1, 2]),
            march_time("28 00:00")
            + timedelta(minutes=30 * dice.randrange(144))
            + dice.choice([0, 0, 0, 1, -1]) * TICK,
        )
        for n in range(count)
    ]
    return (
        rows
        + [(count, None, march_time("29 12:00")), (count + 1, 1, None)] * with_nulls
    )


@pytest.fixture(params=[1, 2, 3])
def dice(request) -> random.Random:
    return random.Random(request.param)


@pytest.fixture
def sides(dice) -> tuple[list, list]:
    return generate_timeline(dice, 600, with_nulls=True), generate_timeline(
        dice, 50, with_nulls=True
    )


def within(event: tuple, readings: list[tuple], tolerance: timedelta) -> list[tuple]:
    _, key, time = event
    return [
        row
        for row in readings
        if None not in (key, time, row[2])
        and row[1] == key
        and abs(row[2] - time) <= tolerance
    ]


def test_band_join(spark, sides):
    events, readings = sides
    joined = band_join(
        make_df(spark, EVENTS, events),
        make_df(spark, READINGS, readings),
        ["key"],
        "time",
        "read_at",
        JOIN_TOLERANCE,
    )
    assert_same_rows(
        joined.select("event", "reading"),
        [
            (event[0], row[0])
            for event in events
            for row in within(event, readings, JOIN_TOLERANCE)
        ],
    )


def test_nearest_join(spark, sides):
    events, readings = sides
    joined = nearest_join(
        make_df(spark, EVENTS, events),
        make_df(spark, READINGS, readings),
        ["key"],
        "time",
        "read_at",
        JOIN_TOLERANCE,
        [asc("reading")],
    )
    expected = [
        (
            event[0],
            min(
                (
                    (abs(time - event[2]), time, n)
                    for n, _, time in within(event, readings, JOIN_TOLERANCE)
                ),
                default=[None],
            )[-1],
        )
        for event in events
    ]
    assert_same_rows(joined.select("event", "reading"), expected)


def test_bracket_join(spark, sides):
    events, readings = sides
    joined = bracket_join(
        make_df(spark, EVENTS, events),
        make_df(spark, READINGS, readings),
        ["key"],
        "time",
        "read_at",
        JOIN_TOLERANCE,
        [asc("reading")],
    )
    expected = []
    for event in events:
        candidates = sorted(
            (abs(time - event[2]), n, time)
            for n, _, time in within(event, readings, JOIN_TOLERANCE)
        )
        before = [n for _, n, time in candidates if time <= event[2]]
        after = [n for _, n, time in candidates if time >= event[2]]
        if before and after:
            expected.append((event[0], before[0], after[0]))
    assert_same_rows(
        joined.select("event", col("before.reading").alias("before"), "after.reading"),
        expected,
    )


@pytest.mark.parametrize("crowded_rows", [0, 1000])
def test_as_of_join(spark, dice, monkeypatch, crowded_rows):
    monkeypatch.setattr("kerbflow.operators.sequences.CROWDED_ROWS", crowded_rows)
    events = generate_timeline(dice, 300)
    readings = generate_timeline(dice, 80)
    joined = as_of_join(
        make_df(spark, EVENTS, events),
        make_df(spark, READINGS, readings).toDF("reading", "key", "time"),
        ["key"],
        "time",
        ["reading"],
        "known",
    )
    expected = [
        (
            event,
            max(
                (
                    (time, n)
                    for n, reading_key, time in readings
                    if reading_key == key and time <= event_time
                ),
                default=[None],
            )[-1],
        )
        for event, key, event_time in events
    ]
    assert_same_rows(joined.select("event", "known.reading"), expected)


@pytest.mark.parametrize("crowded_rows", [0, 20, 1000])
def test_lag_lead_crosses_time_buckets(spark, dice, monkeypatch, crowded_rows):
    monkeypatch.setattr("kerbflow.operators.sequences.CROWDED_ROWS", crowded_rows)
    rows = [
        *generate_timeline(dice, 200),
        *((200 + n, 3, time) for n, _, time in generate_timeline(dice, 20)),
    ]
    sparse_value = when(col("event") % 9 == 0, col("event"))
    result = add_lag_lead(
        make_df(spark, EVENTS, rows),
        ["key"],
        ["time", "event"],
        3 * HOUR,
        {"before": sparse_value},
        {"after": sparse_value},
        "place",
    )
    expected = []
    for key in (1, 2, 3):
        ordered_ids = [
            n
            for _, n in sorted((time, n) for n, row_key, time in rows if row_key == key)
        ]
        for index, n in enumerate(ordered_ids):
            before, after = (
                [m for m in frame if m % 9 == 0] + [None]
                for frame in (ordered_ids[:index][::-1], ordered_ids[index + 1 :])
            )
            expected.append((n, before[0], after[0], index + 1))
    assert_same_rows(result.select("event", "before", "after", "place"), expected)


def test_lag_lead_shuffles_once_without_skewed_keys(spark, dice):
    df = make_df(spark, EVENTS, generate_timeline(dice, 50))
    plan = get_query_plan(
        add_lag_lead(
            df,
            ["key"],
            ["time", "event"],
            HOUR,
            {"before": col("event")},
            position="place",
        )
    )
    assert plan.count(") Exchange") == 1 and "Join" not in plan


def test_sessions_are_merged_across_time_buckets(spark, dice):
    key_times = sorted({(key, time) for _, key, time in generate_timeline(dice, 400)})
    rows = [
        (key, time, time, 1, dice.choice([True] * 12 + [False, None]))
        for key, time in key_times
    ]
    sessions = sessionize(
        make_df(
            spark,
            "key int, first timestamp_ntz, last timestamp_ntz, size bigint, wet boolean",
            rows,
        ),
        ["key"],
        "first",
        "last",
        HOUR,
        HOUR,
        {"size": F.sum},
        col("wet"),
    )
    expected = []
    for previous, (key, time, _, _, is_wet) in itertools.pairwise([(None,) * 5, *rows]):
        if is_wet and previous[0] == key and previous[4] and time - previous[1] <= HOUR:
            expected[-1][2:] = time, expected[-1][3] + 1
        elif is_wet:
            expected.append([key, time, time, 1])
    assert max(end - start for _, start, end, _ in expected) > 3 * HOUR
    assert_same_rows(sessions, expected)


def test_round_to_interval_rounds_half_down(spark):
    cases = {
        march_time("30 10:29"): "30 09:00",
        march_time("30 10:30"): "30 09:00",
        march_time("30 10:30") + TICK: "30 12:00",
        march_time("30 23:00"): "31 00:00",
    }
    times = make_df(spark, "time timestamp_ntz", [(time,) for time in cases])
    assert to_sorted_rows(
        times.withColumn("grid", round_to_interval(col("time"), 3 * HOUR))
    ) == [(time, march_time(expected)) for time, expected in cases.items()]
