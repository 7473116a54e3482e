"""Flight history archive, partitioned by arrival date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbflow.functions.times import is_on_day
from kerbflow.runtime import new_workspace_path
from kerbflow.schemas import FLIGHT
from kerbflow.sources.inputs import read_table
from kerbflow.sources.warehouse import Warehouse

FLIGHT_ARCHIVE = replace(
    FLIGHT, name="flight_archive", generated_ids=False, tracks_source=False
)


def append_day(warehouse: Warehouse, flight: DataFrame, day: date) -> None:
    """Append the flights arriving on `day` to the archive."""
    warehouse.append(FLIGHT_ARCHIVE, flight.filter(is_on_day(col("arrival_time"), day)))


def replace_day(warehouse: Warehouse, flight: DataFrame, day: date) -> None:
    """Overwrite the archive partition for `day` with that day's flights. Other partitions are not modified."""
    warehouse.replace(
        FLIGHT_ARCHIVE,
        flight.filter(is_on_day(col("arrival_time"), day)),
        [day.isoformat()],
    )


def archive_flights_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the flight history by arrival date, then append the latest day and overwrite its partition."""
    warehouse = Warehouse(spark, output_dir or new_workspace_path(spark, "archive"))
    flight = read_table(spark, data_dir, FLIGHT)
    arrival_date = FLIGHT_ARCHIVE.layout.value()
    latest_date = flight.agg(F.max(arrival_date)).first()[0]
    warehouse.replace(
        FLIGHT_ARCHIVE,
        flight.filter(arrival_date.isNull() | (arrival_date < lit(latest_date))),
    )
    if latest_date is not None:
        append_day(warehouse, flight, latest_date)
        replace_day(warehouse, flight, latest_date)
    return warehouse.read_stored(FLIGHT_ARCHIVE)
