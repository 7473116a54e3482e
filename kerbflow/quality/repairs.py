"""Cascading deletes and deduplication for warehouse tables.

Every repair updates child tables before their parents and works from the currently stored data. An interrupted
run therefore leaves no orphans and can be completed by a retry. Repairs are idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct, zeroifnull

from kerbflow.operators.constraints import ConstraintViolation
from kerbflow.operators.groups import union_all, add_group_aggregates
from kerbflow.runtime import run_concurrently, materialize_as_parquet
from kerbflow.schemas import (
    AIRPORTS,
    CITY,
    CITY_REMOVALS,
    FLIGHT,
    POPULATION,
    REMOVED_FLIGHTS,
    STORED_TABLES,
    WEATHER,
    Table,
)
from kerbflow.sources.changes import add_missing, delete, get_count_and_partitions
from kerbflow.sources.inputs import read_table
from kerbflow.sources.warehouse import CommitInfo, Warehouse

CITY_CHILD_TABLES = (POPULATION, AIRPORTS, WEATHER)

MERGED_CITIES = Table(
    "merged_cities",
    {"city_id": "bigint", "surviving_id": "bigint"},
    natural_key=("city_id",),
)


def delete_cities(warehouse: Warehouse, city_ids: DataFrame) -> CommitInfo:
    """Delete cities, cascading to population, weather, airports and flights. Return deleted row counts per table."""
    warehouse.recover(*STORED_TABLES)
    cities = materialize_as_parquet(
        warehouse.read(CITY)
        .select("city_id")
        .join(city_ids.select("city_id").distinct(), "city_id")
    )
    icao_codes = materialize_as_parquet(
        warehouse.read(AIRPORTS).join(cities, "city_id").select("arrival_icao")
    )
    keys = {
        FLIGHT: icao_codes,
        WEATHER: cities,
        POPULATION: cities,
        AIRPORTS: cities,
        CITY: cities,
    }
    deleted_counts = {}
    for table_group in ((FLIGHT, WEATHER, POPULATION), (AIRPORTS,), (CITY,)):
        counts = run_concurrently(
            warehouse.spark,
            (partial(delete, warehouse, table, keys[table]) for table in table_group),
        )
        deleted_counts.update(zip((table.name for table in table_group), counts))
    _require_keys_deleted(warehouse, keys)
    return deleted_counts


def cascade_delete_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the cities listed for removal and return the keys of all input rows missing from the written tables."""
    warehouse = Warehouse.copy_of(spark, data_dir, STORED_TABLES, output_dir)
    delete_cities(warehouse, read_table(spark, data_dir, CITY_REMOVALS))

    def find_deleted_rows(table: Table) -> DataFrame:
        deleted_df = read_table(spark, data_dir, table).join(
            warehouse.read(table), table.primary_key, "left_anti"
        )
        if table is FLIGHT:
            deleted_df = deleted_df.join(
                read_table(spark, data_dir, AIRPORTS), "arrival_icao", "left"
            )
        row_key = col(table.primary_key).cast("string").alias("row_key")
        return deleted_df.select(
            lit(table.name).alias("table_name"), row_key, "city_id"
        )

    return union_all(map(find_deleted_rows, STORED_TABLES))


def merge_cities(warehouse: Warehouse) -> CommitInfo:
    """Merge cities with the same name into the lowest id, remap child rows and record the mapping in `merged_cities`.

    If a city's child rows then share a natural key, the highest id is kept. Returns changed row counts per table.
    """
    warehouse.recover(CITY, *CITY_CHILD_TABLES)
    grouped_df = add_group_aggregates(
        warehouse.read(CITY), ["city_name"], surviving_id=F.min("city_id")
    )
    survivors = materialize_as_parquet(grouped_df.select("city_id", "surviving_id"))
    duplicates_df = survivors.filter(col("city_id") != col("surviving_id"))
    _, *counts = run_concurrently(
        warehouse.spark,
        [
            partial(add_missing, warehouse, MERGED_CITIES, duplicates_df),
            *(
                partial(_remap_city_ids, warehouse, table, survivors)
                for table in CITY_CHILD_TABLES
            ),
        ],
    )
    _require_keys_deleted(
        warehouse, dict.fromkeys(CITY_CHILD_TABLES, duplicates_df.select("city_id"))
    )
    changed_counts = {
        table.name: count for table, count in zip(CITY_CHILD_TABLES, counts)
    }
    return {
        **changed_counts,
        CITY.name: delete(warehouse, CITY, duplicates_df.select("city_id")),
    }


def merge_duplicate_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate cities by name and summarize each remaining city's rows in the repaired tables."""
    warehouse = Warehouse.copy_of(
        spark, data_dir, [CITY, *CITY_CHILD_TABLES], output_dir
    )
    merge_cities(warehouse)
    dfs_to_count = {
        "merged_cities": warehouse.read(MERGED_CITIES).select(
            col("surviving_id").alias("city_id")
        ),
        "population_rows": warehouse.read(POPULATION),
        "airport_rows": warehouse.read(AIRPORTS),
    }
    weather_by_city = warehouse.read(WEATHER).groupBy("city_id")
    summary_df = warehouse.read(CITY).join(
        weather_by_city.agg(
            F.count("*").alias("weather_rows"),
            F.max("weather_id").alias("max_weather_id"),
        ),
        "city_id",
        "left",
    )
    for name, df in dfs_to_count.items():
        summary_df = summary_df.join(
            df.groupBy("city_id").agg(F.count("*").alias(name)), "city_id", "left"
        )
    counts = (zeroifnull(name).alias(name) for name in (*dfs_to_count, "weather_rows"))
    return summary_df.select("city_id", "city_name", *counts, "max_weather_id")


def remove_unnumbered_copies(warehouse: Warehouse) -> int:
    """Deduplicate flights with no flight number by origin, arrival time and airport, keeping the lowest id.

    Duplicates are first written to `removed_flights` with the id of the retained row. Returns the deleted row count.
    """
    warehouse.recover(FLIGHT)
    dedup_key = struct("departure_icao", "arrival_time", "arrival_icao")
    unnumbered_df = (
        warehouse.read_stored(FLIGHT)
        .filter(_is_unnumbered())
        .withColumn("flight", dedup_key)
    )
    grouped_df = add_group_aggregates(
        unnumbered_df, ["flight"], kept_flight_id=F.min("flight_id")
    )
    duplicates_df = grouped_df.filter(col("flight_id") != col("kept_flight_id"))
    add_missing(
        warehouse,
        REMOVED_FLIGHTS,
        duplicates_df.select(*REMOVED_FLIGHTS.stored_columns),
    )
    return delete(
        warehouse,
        FLIGHT,
        warehouse.read(REMOVED_FLIGHTS).select("flight_id"),
        among=_is_unnumbered(),
    )


def dedupe_unnumbered_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate flights with no flight number and return the table with each row's original count in `copies`."""
    warehouse = Warehouse.copy_of(spark, data_dir, [FLIGHT], output_dir)
    remove_unnumbered_copies(warehouse)
    removed_counts_df = (
        warehouse.read(REMOVED_FLIGHTS)
        .groupBy(col("kept_flight_id").alias("flight_id"))
        .count()
    )
    flight = warehouse.read(FLIGHT)
    unnumbered_df = flight.filter(_is_unnumbered()).join(
        removed_counts_df, "flight_id", "left"
    )
    repaired_df = flight.filter(~_is_unnumbered()).unionByName(
        unnumbered_df, allowMissingColumns=True
    )
    return repaired_df.select(
        *FLIGHT.columns, (zeroifnull("count") + 1).alias("copies")
    )


def _is_unnumbered() -> Column:
    return col("flight_num").isNull()


def _remap_city_ids(warehouse: Warehouse, table: Table, survivors: DataFrame) -> int:
    """Remap `city_id` to the surviving city and deduplicate by natural key, keeping the highest primary key."""

    def read_with_surviving_ids(partitions: list[str] | None = None) -> DataFrame:
        return warehouse.read_stored(table, partitions).join(
            survivors, "city_id", "left"
        )

    needs_remap = col("city_id") != col("surviving_id")
    key = [
        "surviving_id",
        *(
            name
            for name in table.natural_key or [table.primary_key]
            if name != "city_id"
        ),
    ]
    key_counts_df = (
        read_with_surviving_ids()
        .dropna(subset=key)
        .groupBy(*key)
        .agg(F.count("*").alias("rows"), F.max(table.primary_key).alias("winner"))
    )
    conflicts_df = materialize_as_parquet(
        key_counts_df.filter(col("rows") > 1).drop("rows")
    )
    is_duplicate = (col(table.primary_key) != col("winner")).eqNullSafe(True)

    count, partitions = get_count_and_partitions(
        table,
        read_with_surviving_ids()
        .join(conflicts_df, key, "left")
        .filter(needs_remap | is_duplicate),
    )
    if count:
        repaired_df = (
            read_with_surviving_ids(partitions)
            .join(conflicts_df, key, "left")
            .filter(~is_duplicate)
        )
        warehouse.replace(
            table,
            repaired_df.withColumn("city_id", coalesce("surviving_id", "city_id")),
            partitions,
        )
    return count


def _require_keys_deleted(
    warehouse: Warehouse, keys: Mapping[Table, DataFrame]
) -> None:
    """Raise `ConstraintViolation` if a written table still contains any of the keys given for it."""

    def find_remaining_keys(table: Table, deleted_keys_df: DataFrame) -> DataFrame:
        existing_keys_df = (
            warehouse.read(table).select(deleted_keys_df.columns).distinct()
        )
        return existing_keys_df.join(
            deleted_keys_df, deleted_keys_df.columns, "left_semi"
        ).select(lit(table.name).alias("table_name"))

    tables = (
        union_all(find_remaining_keys(*entry) for entry in keys.items())
        .agg(collect_set("table_name"))
        .first()[0]
    )
    if tables:
        raise ConstraintViolation(
            f"rows of {', '.join(tables)} still refer to removed parents"
        )
