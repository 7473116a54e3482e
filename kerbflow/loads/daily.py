"""Daily pipeline that runs all five loads against one warehouse and can resume from any stage."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from kerbflow.extract.pages import get_latest_facts
from kerbflow.loads.airports import replace_airports
from kerbflow.loads.cities import add_cities, add_population
from kerbflow.loads.flights import merge_arrivals
from kerbflow.loads.weather import merge_forecasts
from kerbflow.operators.groups import union_all
from kerbflow.runtime import materialize, new_workspace_path
from kerbflow.schemas import (
    AIRPORT_RESPONSES,
    AIRPORTS,
    ARRIVAL_RESPONSES,
    CITY,
    CITY_PAGES,
    FORECAST_RESPONSES,
    STORED_TABLES,
    Table,
)
from kerbflow.sources.inputs import read_fetches, read_table
from kerbflow.sources.warehouse import CommitInfo, Warehouse

STAGES = ("cities", "population", "weather", "airports", "flights")


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    run_id: str,
    stop_after: str = STAGES[-1],
    since: date | None = None,
) -> dict[str, CommitInfo]:
    """Load landed data from `data_dir` into the warehouse at `output_dir`, and return each stage's commit info.

    Missing warehouse tables are initialized from `data_dir`, or start empty. Stages already completed under this
    `run_id` (usually the date) are skipped, so a rerun resumes an interrupted run and is a no-op for a completed
    one. Loads are idempotent; `since` only avoids reading older fetches. Airport searches are always read in
    full, because each city's latest search applies regardless of its age.
    """
    warehouse = Warehouse.copy_of(spark, data_dir, STORED_TABLES, output_dir)
    run_prefix = f"daily/{run_id}"

    # Exclude city ids assigned in this run: the feeds were requested earlier and may use them for other cities.
    start_state = warehouse.once(
        f"{run_prefix}/start", lambda: {"last_city_id": warehouse.last_id(CITY)}
    )
    existing_cities = warehouse.read(CITY).filter(
        col("city_id") <= start_state["last_city_id"]
    )

    @cache
    def get_facts() -> DataFrame:
        return materialize(
            get_latest_facts(read_fetches(spark, data_dir, CITY_PAGES, since))
        )

    def load_weather() -> CommitInfo:
        responses = read_fetches(spark, data_dir, FORECAST_RESPONSES, since)
        return merge_forecasts(
            warehouse, responses, existing_cities, step=f"{run_prefix}/weather/merge"
        )

    def load_flights() -> CommitInfo:
        responses = read_fetches(spark, data_dir, ARRIVAL_RESPONSES, since)
        return merge_arrivals(
            warehouse,
            responses,
            warehouse.read(AIRPORTS),
            existing_cities,
            step=f"{run_prefix}/flights/merge",
        )

    loaders = {
        "cities": lambda: add_cities(
            warehouse, get_facts(), f"{run_prefix}/cities/append"
        ),
        "population": lambda: add_population(
            warehouse, get_facts(), f"{run_prefix}/population/append"
        ),
        "weather": load_weather,
        "airports": lambda: replace_airports(
            warehouse, read_fetches(spark, data_dir, AIRPORT_RESPONSES), existing_cities
        ),
        "flights": load_flights,
    }
    return {
        stage: warehouse.once(f"{run_prefix}/{stage}", loaders[stage])
        for stage in STAGES[: STAGES.index(stop_after) + 1]
    }


def count_table_changes(table: Table, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the row counts of two table snapshots and the number of primary keys added and removed."""
    key, is_new = table.primary_key, col("is_new")
    all_keys = before.select(key, lit(False).alias("is_new")).union(
        after.select(key, lit(True))
    )
    key_counts = all_keys.groupBy(key).agg(
        count_if(~is_new).alias("before"), count_if(is_new).alias("after")
    )
    return key_counts.agg(
        lit(table.name).alias("table_name"),
        zeroifnull(F.sum("before")).alias("rows_before"),
        zeroifnull(F.sum("after")).alias("rows_after"),
        count_if(col("before") == 0).alias("rows_added"),
        count_if(col("after") == 0).alias("rows_removed"),
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "first",
) -> DataFrame:
    """Run the daily pipeline through the weather stage, resume it to completion, and return change counts per table."""
    output_dir = output_dir or new_workspace_path(spark, "warehouse")
    run_stages(spark, data_dir, output_dir, run_id, stop_after="weather")
    run_stages(spark, data_dir, output_dir, run_id)
    warehouse = Warehouse(spark, output_dir)
    return union_all(
        count_table_changes(
            table, read_table(spark, data_dir, table), warehouse.read(table)
        )
        for table in STORED_TABLES
    )
