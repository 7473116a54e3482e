"""Readers for the input folder, which holds one `<table>.parquet` file or folder per table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbflow.functions.times import is_on_or_after_day
from kerbflow.runtime import ensure_parallelism
from kerbflow.schemas import CITY, Table, to_ddl
from kerbflow.sources.folders import Folder
from kerbflow.sources.journal import Journal


def read_table(
    spark: SparkSession, data_dir: str, table: Table, with_source: bool = False
) -> DataFrame:
    """Read a table's declared columns and optionally `source`, which is only populated in a warehouse.

    Raises `UnfinishedChange` rather than returning partial data if a warehouse table has a pending commit.
    """
    Journal(Folder(spark, data_dir)).require_whole(table)
    columns = table.stored_columns if with_source else table.columns
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(f"{data_dir}/{table.folder}")
        .select(*columns)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_fetches(
    spark: SparkSession, data_dir: str, table: Table, since: date | None = None
) -> DataFrame:
    """Read raw pages or responses for parsing, optionally only those fetched on or after `since`."""
    fetches = read_table(spark, data_dir, table)
    return ensure_parallelism(
        (
            fetches.filter(is_on_or_after_day(col("fetched_at"), since))
            if since
            else fetches
        ),
        table.primary_key,
    )


def seed_cities(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a DataFrame of seed cities from names given in code or on the command line."""
    return spark.tvf.explode(lit(list(names)).cast("array<string>")).toDF("city_name")


def preview_cities(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the stored cities with the lowest ids."""
    return read_table(spark, data_dir, CITY).orderBy("city_id").limit(rows)
