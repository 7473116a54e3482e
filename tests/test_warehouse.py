"""Writes must recover from a crash at any point, modify only their partitions, and never destroy external data."""

from __future__ import annotations

import itertools
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, struct, when

from kerbflow.runtime import SPLIT_BYTES, small_splits
from kerbflow.schemas import CITY, FLIGHT, SOURCE_COLUMN, SOURCE_TYPE, WEATHER
from kerbflow.sources.changes import delete, insert, merge
from kerbflow.sources.folders import Folder
from kerbflow.sources.inputs import read_table
from kerbflow.sources.journal import UnfinishedChange
from kerbflow.sources.warehouse import FILE_COLUMN, Warehouse
from tests.support import (
    SimulatedCrash,
    march_time,
    data_files,
    make_df,
    to_sorted_rows,
    settings,
)

FLIGHTS = [
    (1, "XX 1", "ORIG", march_time("28 08:00"), "AAAA", "Aldo"),
    (2, "XX 2", "ORIG", march_time("30 02:30"), "BBBB", "Esk"),
    (5, "XX 3", "ORIG", march_time("30 09:00"), "AAAA", "Aldo"),
    (9, "XX 4", "ORIG", None, "AAAA", "Aldo"),
]


@pytest.fixture
def filled(spark, warehouse) -> Warehouse:
    warehouse.create(FLIGHT, make_df(spark, FLIGHT, FLIGHTS))
    return warehouse


def test_warehouse_is_readable_as_input_folder(spark, filled):
    assert to_sorted_rows(read_table(spark, filled.folder.root, FLIGHT)) == FLIGHTS


def test_create_rejects_existing_folder(spark, filled):
    with pytest.raises(FileExistsError):
        filled.create(FLIGHT, make_df(spark, FLIGHT, []))
    assert to_sorted_rows(filled.read(FLIGHT)) == FLIGHTS


def test_interrupted_create_can_be_retried(spark, warehouse):
    df = make_df(spark, FLIGHT, FLIGHTS)
    with pytest.raises(Exception, match="lost"):
        warehouse.create(
            FLIGHT, df.repartition(2).withColumn("city_name", raise_error("lost"))
        )
    assert not warehouse.has(FLIGHT)
    warehouse.create(FLIGHT, df)
    assert to_sorted_rows(warehouse.read(FLIGHT)) == FLIGHTS


def test_partition_replace_preserves_other_files_and_cleans_up_staging(filled):
    files_before = data_files(filled.folder.root)
    filled.replace(
        FLIGHT,
        filled.read(FLIGHT, ["2025-03-30"]).filter("flight_id = 2"),
        ["2025-03-30"],
    )
    files_after = data_files(filled.folder.root)
    assert {
        path.parent.name for path, _ in files_before.items() ^ files_after.items()
    } == {"arrival_date=2025-03-30"}
    assert to_sorted_rows(filled.read(FLIGHT).select("flight_id")) == [(1,), (2,), (9,)]


def test_files_from_earlier_job_are_retained_as_previous_version(spark, filled):
    reopened = Warehouse(spark, filled.folder.root)
    for name in ("First", "Second"):
        reopened.replace(
            FLIGHT,
            reopened.read(FLIGHT, ["2025-03-30"]).withColumn("city_name", lit(name)),
            ["2025-03-30"],
        )
    [version] = reopened.folder.children("_retired")
    assert (
        to_sorted_rows(
            read_table(spark, reopened.folder.path(f"_retired/{version}"), FLIGHT)
        )
        == FLIGHTS[1:3]
    )

    filled.replace(FLIGHT, filled.read(FLIGHT))
    assert len(filled.folder.children("_retired")) == 2 and not filled.folder.children(
        "_staging"
    )


def test_staging_failure_leaves_table_unchanged(filled):
    files_before = data_files(filled.folder.root)
    with pytest.raises(Exception, match="lost"):
        filled.replace(
            FLIGHT,
            filled.read(FLIGHT).withColumn("city_name", raise_error("lost")),
            step="rename",
        )
    assert data_files(filled.folder.root) == files_before
    assert filled.receipt("rename") is None and not filled.folder.children("_staging")


def test_next_job_completes_interrupted_commit(spark, filled, stop_while_writing):
    stop_while_writing(FLIGHT)
    renamed = filled.read(FLIGHT, ["2025-03-30"]).withColumn("city_name", lit("New"))
    with pytest.raises(SimulatedCrash):
        filled.replace(
            FLIGHT, renamed, ["2025-03-30"], {"rows": F.count("*")}, "rename"
        )
    with pytest.raises(UnfinishedChange):
        read_table(spark, filled.folder.root, FLIGHT)

    reopened = Warehouse(spark, filled.folder.root)
    with pytest.raises(UnfinishedChange):
        reopened.read(FLIGHT)
    reopened.recover(FLIGHT)
    assert reopened.once("rename", lambda: pytest.fail("the step ran twice")) == {
        "rows": 2
    }
    assert to_sorted_rows(reopened.read(FLIGHT).select("flight_id", "city_name")) == [
        (1, "Aldo"),
        (2, "New"),
        (5, "New"),
        (9, "Aldo"),
    ]


def test_replace_is_atomic_at_every_crash_point(spark, tmp_path, monkeypatch):
    move_into = Folder.move_into
    days = ["2025-03-28", "2025-03-30"]
    renamed = [(*row[:-1], "New") for row in FLIGHTS[:3]]
    for crash_at in itertools.count():
        warehouse, move_counter = (
            Warehouse(spark, str(tmp_path / str(crash_at))),
            itertools.count(),
        )
        warehouse.create(FLIGHT, make_df(spark, FLIGHT, FLIGHTS))

        def crash_on_nth_move(self, source, target):
            if next(move_counter) == crash_at:
                raise SimulatedCrash
            move_into(self, source, target)

        with monkeypatch.context() as patch, suppress(SimulatedCrash):
            patch.setattr(Folder, "move_into", crash_on_nth_move)
            warehouse.replace(
                FLIGHT, make_df(spark, FLIGHT, renamed), days, step="rename"
            )
            break
        reopened = Warehouse(spark, warehouse.folder.root)
        reopened.recover(FLIGHT)
        assert to_sorted_rows(reopened.read(FLIGHT)) == (
            FLIGHTS if reopened.receipt("rename") is None else renamed + FLIGHTS[3:]
        )
        assert reopened.receipt("rename") is None or not data_files(
            reopened.folder.path("_staging")
        )
    assert crash_at > 5


def test_step_record_cannot_be_overwritten(warehouse):
    warehouse.record("step", {"rows": 1})
    with pytest.raises(FileExistsError):
        warehouse.record("step", {"rows": 2})


def test_crash_during_append_does_not_lose_or_duplicate_rows(
    spark, filled, monkeypatch
):
    new_flights = [(flight_id + 10, *rest) for flight_id, *rest in FLIGHTS]
    move_into = Folder.move_into

    def crash_on_second_partition(self, source, target):
        if target.endswith("2025-03-30"):
            raise SimulatedCrash
        move_into(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_into", crash_on_second_partition)
        filled.append(FLIGHT, make_df(spark, FLIGHT, new_flights))
    filled.recover(FLIGHT)
    assert to_sorted_rows(filled.read(FLIGHT)) == FLIGHTS + new_flights


def test_write_does_not_recover_unfinished_change_of_another_table(
    spark, filled, stop_while_writing
):
    stop_while_writing(FLIGHT)
    with pytest.raises(SimulatedCrash):
        filled.replace(FLIGHT, filled.read(FLIGHT))
    filled.create(CITY, make_df(spark, CITY, [(1, "Aldo", None, None, None)]))
    with pytest.raises(UnfinishedChange):
        filled.read(FLIGHT)


def test_delete_empties_whole_partitions_including_null_partition(spark, filled):
    keys = make_df(spark, "arrival_icao string", [("AAAA",)])
    assert delete(filled, FLIGHT, keys) == 3
    assert to_sorted_rows(filled.read(FLIGHT)) == [FLIGHTS[1]]
    files_before = data_files(filled.folder.root)
    assert delete(filled, FLIGHT, keys) == 0
    assert data_files(filled.folder.root) == files_before


def test_deleted_ids_are_not_reused(spark, warehouse):
    def insert_cities(*names):
        insert(
            warehouse,
            CITY,
            make_df(
                spark, CITY, [(None, name, None, None, None) for name in names]
            ).drop("city_id"),
        )

    insert_cities("Esk", "Aldo")
    delete(warehouse, CITY, make_df(spark, "city_name string", [("Esk",)]))
    insert_cities("Fell")
    assert to_sorted_rows(warehouse.read(CITY).select("city_id", "city_name")) == [
        (1, "Aldo"),
        (3, "Fell"),
    ]


def test_externally_written_table_is_scanned_for_last_id(spark, warehouse):
    make_df(spark, CITY, [(41, "Aldo", None, None, None)]).write.parquet(
        str(Path(warehouse.folder.root, CITY.folder))
    )
    assert warehouse.last_id(CITY) == 41


def merge_noon_forecasts(
    warehouse: Warehouse, city_ids: range, temperature: float = 1.0
):
    """Upsert one noon forecast per city."""
    noon = lit("2025-03-28 12:00:00").cast("timestamp_ntz")
    cities = (
        warehouse.spark.range(city_ids.start, city_ids.stop)
        .toDF("city_id")
        .repartition(3)
    )
    values = {
        name: lit(temperature).cast(WEATHER.columns[name])
        for name in WEATHER.value_columns
    }
    source = struct(noon, "city_id", lit(0)).cast(SOURCE_TYPE)
    incoming = cities.withColumns(
        {"forecast_time": noon, SOURCE_COLUMN: source, **values}
    )
    return merge(warehouse, WEATHER, incoming, ["2025-03-28"], len(city_ids))


@pytest.mark.parametrize("size", [10, 250_000])
def test_ids_are_assigned_in_key_order_regardless_of_batch_size(
    warehouse, many_partitions, size
):
    merge_noon_forecasts(warehouse, range(1, 4))
    assert merge_noon_forecasts(warehouse, range(1, size + 1))["inserted"] == size - 3
    assert warehouse.read(WEATHER).filter("weather_id = city_id").count() == size


def test_single_city_merge_rewrites_one_file_in_partition(
    spark, warehouse, many_partitions
):
    merge_noon_forecasts(warehouse, range(1, 5000))
    folder = warehouse.folder.path(WEATHER.folder)
    reopened = Warehouse(spark, warehouse.folder.root)
    files_before = data_files(folder)
    for temperature in (2.0, 3.0):
        assert (
            merge_noon_forecasts(reopened, range(77, 78), temperature)["changed"] == 1
        )
    assert (
        len(files_before) == 8
        and len(files_before.items() - data_files(folder).items()) == 1
    )
    assert len(data_files(warehouse.folder.path("_retired"))) == 1
    assert to_sorted_rows(reopened.read(WEATHER).groupBy("temperature").count()) == [
        (1.0, 4998),
        (3.0, 1),
    ]


def test_warehouse_copy_preserves_source_lineage(spark, warehouse):
    merge_noon_forecasts(warehouse, range(1, 3))
    copy = Warehouse.copy_of(spark, warehouse.folder.root, [WEATHER])
    assert to_sorted_rows(copy.read_stored(WEATHER).select("source.response_id")) == [
        (1,),
        (2,),
    ]


def make_flights_df(spark, num_rows: int, day_offset_expr: str = "0"):
    """Build one flight per airport in four partitions, each arriving `day_offset_expr` days after 1 March."""
    time = expr(
        f"timestampadd(DAY, {day_offset_expr}, TIMESTAMP_NTZ '2025-03-01 12:00:00')"
    )
    values = {"flight_id": col("id"), "arrival_time": time, "arrival_icao": col("id")}
    columns = (
        values.get(name, lit(None)).cast(data_type).alias(name)
        for name, data_type in FLIGHT.columns.items()
    )
    return spark.range(0, num_rows, 1, 4).select(*columns)


def count_rows_per_file(warehouse: Warehouse) -> list[int]:
    return [
        count
        for _, count in to_sorted_rows(
            warehouse.read_located(FLIGHT).groupBy(FILE_COLUMN).count()
        )
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_rows_per_write_task_are_bounded(spark, warehouse, monkeypatch, broadcast_rows):
    monkeypatch.setattr("kerbflow.runtime.ROWS_PER_TASK", 100)
    monkeypatch.setattr("kerbflow.runtime.SPLIT_BYTES", 1 << 20)
    monkeypatch.setattr("kerbflow.sources.changes.BROADCAST_ROWS", broadcast_rows)
    warehouse.create(FLIGHT, make_flights_df(spark, 3000))
    assert max(count_rows_per_file(warehouse)) < 200
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        predicate = when(col("flight_id") < 8, col("flight_id") < 5)
        assert (
            delete(warehouse, FLIGHT, spark.range(10).toDF("flight_id"), predicate) == 5
        )
    assert max(count_rows_per_file(warehouse)) < 200
    assert to_sorted_rows(warehouse.read(FLIGHT).select("flight_id")) == [
        (n,) for n in range(5, 3000)
    ]


def test_split_size_is_restored_only_after_last_overlapping_write(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    first = small_splits(spark)
    second = small_splits(spark)
    with settings(spark, {config_key: "1g"}):
        first.__enter__()
        with second:
            first.__exit__(None, None, None)
            assert spark.conf.get(config_key) == str(SPLIT_BYTES)
        assert spark.conf.get(config_key) == "1g"


@pytest.mark.parametrize("day, files", [("id DIV 60000", 4), ("id % 20", 20)])
def test_history_is_shuffled_only_if_not_clustered_by_date(
    spark, warehouse, day, files
):
    history = make_flights_df(spark, 120_000, day)
    # With this setting, AQE coalesces a shuffle into one task, which writes one file per date.
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        warehouse.create(FLIGHT, history)
    assert count_rows_per_file(warehouse) == [120_000 // files] * files
    assert (
        warehouse.read(FLIGHT).exceptAll(history).isEmpty()
        and warehouse.last_id(FLIGHT) == 119_999
    )
