"""Idempotent loads of cities and their population figures from landed pages."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from kerbflow.extract.pages import FACT_COLUMNS, get_latest_facts
from kerbflow.loads.quarantine import is_rejected, reject_dates, set_aside
from kerbflow.operators.constraints import cast_to_schema, constraint_violation_reason
from kerbflow.runtime import run_concurrently, materialize, materialize_with_metrics
from kerbflow.schemas import CITY, CITY_PAGES, POPULATION, Table
from kerbflow.sources.changes import insert
from kerbflow.sources.inputs import read_fetches
from kerbflow.sources.warehouse import CommitInfo, Warehouse


def add_cities(
    warehouse: Warehouse, facts: DataFrame, step: str | None = None
) -> CommitInfo:
    """Insert the cities in `facts` whose names are not stored yet, and quarantine constraint violations."""
    warehouse.recover(CITY)
    columns = ["city_name", *CITY.value_columns]
    new_cities = facts.join(
        warehouse.read(CITY).select("city_name").distinct(), "city_name", "left_anti"
    )
    return _validate_and_load(
        warehouse,
        CITY,
        new_cities,
        constraint_violation_reason(CITY, columns),
        lambda valid_facts: valid_facts.select(*columns),
        step,
    )


def add_population(
    warehouse: Warehouse, facts: DataFrame, step: str | None = None
) -> CommitInfo:
    """Insert a population row for every city matched by name, unless it already has one for that year."""
    warehouse.recover(POPULATION)
    cities = warehouse.read(CITY).select("city_name", "city_id")
    existing_keys = (
        warehouse.read(POPULATION).select(*POPULATION.natural_key).distinct()
    )
    known_names = cities.select("city_name", lit(True).alias("known_city")).distinct()
    reject_reason = when(col("known_city").isNull(), "unknown_city").when(
        col("population_size").isNull(), "out_of_range"
    )

    def build_new_rows(valid_facts: DataFrame) -> DataFrame:
        population = valid_facts.join(cities, "city_name").select(
            *POPULATION.natural_key, "population_size"
        )
        return population.join(existing_keys, list(POPULATION.natural_key), "left_anti")

    return _validate_and_load(
        warehouse,
        POPULATION,
        facts.join(known_names, "city_name", "left"),
        reject_reason,
        build_new_rows,
        step,
    )


def load_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new cities from landed pages, and return the city table with an `is_new` flag."""
    warehouse = Warehouse.copy_of(spark, data_dir, [CITY], output_dir)
    last_id = warehouse.last_id(CITY)
    add_cities(warehouse, get_latest_facts(read_fetches(spark, data_dir, CITY_PAGES)))
    return warehouse.read(CITY).withColumn("is_new", col("city_id") > last_id)


def load_population(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strip_footnotes: bool = False,
) -> DataFrame:
    """Load new cities and each city's latest population, and return the population table with city names."""
    warehouse = Warehouse.copy_of(spark, data_dir, [CITY, POPULATION], output_dir)
    last_id = warehouse.last_id(POPULATION)
    facts = materialize(
        get_latest_facts(read_fetches(spark, data_dir, CITY_PAGES), strip_footnotes)
    )
    add_cities(warehouse, facts)
    add_population(warehouse, facts)
    population_with_city = warehouse.read(POPULATION).join(
        warehouse.read(CITY), "city_id", "left"
    )
    is_new = (col("population_id") > last_id).alias("is_new")
    return population_with_city.select(
        "population_id",
        "city_id",
        "city_name",
        "population_size",
        "timestamp_population",
        is_new,
    )


def _validate_and_load(
    warehouse: Warehouse,
    table: Table,
    facts: DataFrame,
    reject_reason: Column,
    build_rows: Callable[[DataFrame], DataFrame],
    step: str | None,
) -> CommitInfo:
    """Quarantine facts with a non-null `reject_reason`; transform the rest with `build_rows` and insert them."""
    validated, metrics = materialize_with_metrics(
        facts.withColumn("reason", reject_reason),
        rejected=count("reason"),
        dates=reject_dates(table),
    )
    quarantine_input = validated.withColumns(
        {"position": lit(None).cast("int"), "raw": to_json(struct(*FACT_COLUMNS))}
    )
    insert_valid = partial(
        insert,
        warehouse,
        table,
        cast_to_schema(build_rows(validated.filter(~is_rejected())), table),
        step,
    )
    quarantine_rejected = partial(
        set_aside,
        warehouse,
        table,
        quarantine_input,
        "page_id",
        "city_name",
        metrics["dates"],
    )
    commit_info, _ = run_concurrently(
        warehouse.spark,
        [partial(warehouse.once, step, insert_valid), quarantine_rejected],
    )
    return {**commit_info, "rejected": metrics["rejected"]}
