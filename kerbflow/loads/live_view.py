"""Refresh the base tables of the persistent flight and weather view."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.loads.flights import refresh_flights
from kerbflow.loads.weather import refresh_weather
from kerbflow.runtime import (
    run_concurrently,
    new_workspace_path,
    estimate_sort_partitions,
)
from kerbflow.schemas import FLIGHT, STORED_TABLES, WEATHER
from kerbflow.sources.catalog import read_view, recreate_database
from kerbflow.sources.inputs import read_table


def lasting_weather_view(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "kerbflow_live",
) -> DataFrame:
    """Set up a database with the flight and weather view, refresh its tables, and read the view from a new session."""
    location = output_dir or new_workspace_path(spark, "database")
    recreate_database(
        spark,
        database,
        location,
        {table: read_table(spark, data_dir, table) for table in STORED_TABLES},
    )
    run_concurrently(
        spark,
        (
            partial(load, spark, data_dir, location)
            for load in (refresh_weather, refresh_flights)
        ),
    )

    # The view's join sorts both tables and would spill with too few shuffle partitions.
    reader_session = spark.newSession()
    if num_partitions := estimate_sort_partitions(
        reader_session,
        sum(read_table(spark, location, table).count() for table in (FLIGHT, WEATHER)),
    ):
        reader_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return read_view(reader_session, database)
