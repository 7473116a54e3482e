"""Test the output of data quality checks and repairs, and that repairs are resumable and idempotent."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from kerbflow.quality.checks import (
    check_foreign_keys,
    check_keys,
    quarantine_feed_items,
)
from kerbflow.quality.repairs import (
    MERGED_CITIES,
    delete_cities,
    merge_cities,
    remove_unnumbered_copies,
)
from kerbflow.schemas import (
    AIRPORTS,
    CITY,
    FLIGHT,
    POPULATION,
    REMOVED_FLIGHTS,
    STORED_TABLES,
    WEATHER,
)
from kerbflow.sources.warehouse import Warehouse
from tests.documents import search
from tests.support import (
    SimulatedCrash,
    march_time,
    data_files,
    make_df,
    to_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory) -> str:
    """Write inputs with a duplicate city (Aldo) and orphaned references to city 99 and airport LOST."""
    population_size = Decimal("1.00")
    null_measures = (None,) * 5
    return write_inputs(
        tmp_path_factory.mktemp("twins"),
        city=[
            (1, "Aldo", "First", None, None),
            (2, "Aldo", "Second", None, None),
            (3, "aldo", None, None, None),
        ],
        population=[
            (1, 1, population_size, 2020),
            (2, 2, population_size, 2020),
            (3, 2, population_size, None),
            (4, 1, population_size, None),
            (5, 99, population_size, 2020),
            (6, 99, population_size, 2020),
        ],
        airports=[("AAAA", 1), ("BBBB", 2), ("CCCC", None)],
        weather=[
            (1, 2, march_time("28 09:00"), *null_measures),
            (2, 1, march_time("28 09:00"), *null_measures),
            (3, 2, march_time("29 09:00"), *null_measures),
            (4, 3, march_time("30 09:00"), *null_measures),
        ],
        flight=[
            (1, "XX 1", "BBBB", march_time("28 08:00"), "AAAA", "Aldo"),
            (2, None, None, None, "BBBB", "Aldo"),
            (3, None, None, None, "BBBB", "Other"),
            (4, "", None, None, "LOST", "Aldo"),
            (5, "", None, None, "LOST", "Aldo"),
        ],
        airport_responses=[(1, 1, march_time("27 10:00"), 200, search("AAAA", "FIVES"))]
        * 2,
    )


@pytest.fixture
def stored(spark, twins, tmp_path) -> Warehouse:
    return Warehouse.copy_of(spark, twins, STORED_TABLES, str(tmp_path))


def ids(warehouse, table) -> list:
    return [row[0] for row in to_sorted_rows(warehouse.read(table))]


@pytest.mark.parametrize("stopped_at", [FLIGHT, AIRPORTS])
def test_cascading_delete_resumes_after_crash(
    spark, twins, stored, stop_while_writing, stopped_at
):
    delete_ids_df = make_df(spark, "city_id bigint", [(2,), (2,), (99,)])
    stop_while_writing(stopped_at)
    with pytest.raises(SimulatedCrash):
        delete_cities(stored, delete_ids_df)
    delete_cities(stored, delete_ids_df)
    assert [ids(stored, table) for table in STORED_TABLES] == [
        [1, 3],
        [1, 4, 5, 6],
        ["AAAA", "CCCC"],
        [2, 4],
        [1, 4, 5],
    ]
    assert to_sorted_rows(
        check_foreign_keys(spark, stored.folder.root)
    ) == to_sorted_rows(check_foreign_keys(spark, twins))
    assert not any(delete_cities(stored, delete_ids_df).values())


def test_merge_cities_resumes_after_crash(stored, stop_while_writing):
    stop_while_writing(WEATHER)
    with pytest.raises(SimulatedCrash):
        merge_cities(stored)
    merge_cities(stored)
    assert to_sorted_rows(stored.read(CITY).select("city_id", "country")) == [
        (1, "First"),
        (3, None),
    ]
    assert to_sorted_rows(
        stored.read(POPULATION).select("population_id", "city_id")
    ) == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 99),
        (6, 99),
    ]
    assert to_sorted_rows(stored.read(AIRPORTS)) == [
        ("AAAA", 1),
        ("BBBB", 1),
        ("CCCC", None),
    ]
    assert to_sorted_rows(stored.read(WEATHER).select("weather_id", "city_id")) == [
        (2, 1),
        (3, 1),
        (4, 3),
    ]
    assert not any(merge_cities(stored).values())
    assert to_sorted_rows(stored.read(MERGED_CITIES)) == [(2, 1)]


def test_removed_duplicates_are_archived_exactly_once(stored, stop_while_writing):
    stop_while_writing(FLIGHT)
    with pytest.raises(SimulatedCrash):
        remove_unnumbered_copies(stored)
    remove_unnumbered_copies(stored)
    files_before = data_files(stored.folder.root)
    assert (
        remove_unnumbered_copies(stored) == 0
        and data_files(stored.folder.root) == files_before
    )
    assert ids(stored, FLIGHT) == [1, 2, 4, 5]
    assert to_sorted_rows(stored.read(REMOVED_FLIGHTS)) == [
        (3, None, None, None, "BBBB", "Other", 2)
    ]


def test_duplicate_keys_are_written_with_counts(spark, twins, tmp_path):
    check_keys(spark, twins, str(tmp_path))
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "repeated_keys"))) == [
        ("city", "natural", '{"city_name":"Aldo"}', 2),
        ("population", "natural", '{"city_id":99,"timestamp_population":2020}', 2),
    ]


def test_key_check_preserves_microsecond_precision(spark, tmp_path):
    weather = [
        (n, 1, march_time(f"28 09:00:00.00000{n % 2}"), *(None,) * 5) for n in range(4)
    ]
    checks_df = check_keys(
        spark, write_inputs(tmp_path / "in", weather=weather), str(tmp_path)
    )
    assert ("weather", "natural", 4, 0, 2, 2) in to_sorted_rows(checks_df)
    assert spark.read.parquet(str(tmp_path / "repeated_keys")).distinct().count() == 2


def test_invalid_items_are_quarantined_with_raw_json(spark, twins, tmp_path):
    quarantine_feed_items(spark, twins, str(tmp_path))
    [(*fields, raw_json)] = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "feed_quarantine"))
    )
    assert (fields, json.loads(raw_json)) == (
        ["airport", 1, 1, "too_long"],
        {"icao": "FIVES"},
    )
