"""Register the five warehouse tables as a Spark catalog database for SQL access."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from kerbflow.analytics.flight_weather import MAX_FORECAST_GAP, VIEW
from kerbflow.operators.constraints import ConstraintViolation, any_null
from kerbflow.operators.groups import union_all
from kerbflow.runtime import run_concurrently, materialize, new_workspace_path
from kerbflow.schemas import AIRPORTS, FLIGHT, STORED_TABLES, WEATHER, Table
from kerbflow.sources.folders import OWNER_MARKER_FILE, RETIRED, Folder, ManagedFolder
from kerbflow.sources.inputs import read_table
from kerbflow.sources.warehouse import Warehouse

OWNER_MARKER = "Created by kerbflow"

# Explode each forecast into the one or two days its match window overlaps, so the range join runs as an equi-join.
FLIGHT_WEATHER_SQL = """
SELECT f.flight_id, w.weather_id, w.city_id, f.flight_num, f.arrival_icao, f.arrival_time, w.forecast_time,
       CAST(f.arrival_time - w.forecast_time AS BIGINT) AS gap_seconds,
       w.outlook, w.temperature, w.feels_like, w.wind_speed, w.rain_prob
FROM {database}.flight f
JOIN {database}.airports a ON a.arrival_icao = f.arrival_icao
JOIN (
    SELECT *, explode(sequence(
        unix_date(CAST(forecast_time - {reach} AS DATE)), unix_date(CAST(forecast_time + {reach} AS DATE))
    )) AS day
    FROM {database}.weather
) w ON w.city_id = a.city_id
   AND w.day = unix_date(CAST(f.arrival_time AS DATE))
   AND f.arrival_time BETWEEN w.forecast_time - {reach} AND w.forecast_time + {reach}
"""


def recreate_database(
    spark: SparkSession,
    database: str,
    location: str,
    table_dfs: Mapping[Table, DataFrame],
) -> None:
    """Drop and recreate `database` with the given tables and the flight weather view.

    The tables are backed by a new warehouse at `location`, so later sessions see any data loaded there.
    Rows are validated before anything is dropped. Raises if an existing database or non-empty folder was not
    created by this function. Files from a previous run are moved to `_retired`.
    """
    if (
        spark.catalog.databaseExists(database)
        and spark.catalog.getDatabase(database).description != OWNER_MARKER
    ):
        raise PermissionError(f"database {database} was not created by this job")
    folder = Folder(spark, location)
    if folder.children("") and not folder.exists(OWNER_MARKER_FILE):
        raise FileExistsError(location)
    run_concurrently(
        spark, (partial(_validate_keys, table, df) for table, df in table_dfs.items())
    )

    quoted_db = _identifier(database)
    if folder.exists(OWNER_MARKER_FILE):
        # Materialize first, since the DataFrames may read from the files that are about to be moved.
        table_dfs = dict(
            zip(
                table_dfs,
                run_concurrently(
                    spark, (partial(materialize, df) for df in table_dfs.values())
                ),
            )
        )
        retired_folder = ManagedFolder(folder, RETIRED)
        for child in set(folder.children("")) - {OWNER_MARKER_FILE, RETIRED}:
            folder.move_into(child, f"{retired_folder.name}/{child}")
    else:
        folder.write_note(OWNER_MARKER_FILE, {"database": database})
    spark.sql(f"DROP DATABASE IF EXISTS {quoted_db} CASCADE")
    spark.sql(
        f"CREATE DATABASE {quoted_db} COMMENT '{OWNER_MARKER}' LOCATION :folder",
        {"folder": folder.path("_database")},
    )
    warehouse = Warehouse(spark, location)

    def create_table(table: Table) -> None:
        warehouse.create(table, table_dfs[table])
        # Recursive file lookup avoids partition metadata in the catalog, which every load would have to update.
        path = folder.path(table.folder)
        schema = StructType.fromDDL(table.ddl)
        spark.catalog.createTable(
            f"{quoted_db}.{table.name}",
            path,
            "parquet",
            schema,
            recursiveFileLookup="true",
        )

    run_concurrently(spark, (partial(create_table, table) for table in table_dfs))
    if {FLIGHT, AIRPORTS, WEATHER} <= table_dfs.keys():
        view_sql = FLIGHT_WEATHER_SQL.format(
            database=quoted_db, reach=f"INTERVAL {MAX_FORECAST_GAP.seconds} SECONDS"
        )
        spark.sql(f"CREATE VIEW {quoted_db}.{VIEW} AS {view_sql}")


def read_view(spark: SparkSession, database: str) -> DataFrame:
    """Refresh the underlying tables and read the flight weather view."""
    quoted_db = _identifier(database)
    for table in (FLIGHT, AIRPORTS, WEATHER):
        spark.catalog.refreshTable(f"{quoted_db}.{table.name}")
    return spark.sql(f"SELECT * FROM {quoted_db}.{VIEW}")


def describe_table(spark: SparkSession, database: str, table: Table) -> DataFrame:
    """Return one row per column of the catalog table, with its data type and non-null count."""
    df = spark.table(f"{_identifier(database)}.{table.name}")
    column_stats = [
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name == table.primary_key).alias("is_primary_key"),
            count("*").alias("table_rows"),
            count(field.name).alias("filled_rows"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def create_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "kerbflow",
) -> DataFrame:
    """Create the five tables from their declared schemas, load the stored history and describe their columns."""
    table_dfs = {table: read_table(spark, data_dir, table) for table in STORED_TABLES}
    recreate_database(
        spark, database, output_dir or new_workspace_path(spark, "database"), table_dfs
    )
    return union_all(describe_table(spark, database, table) for table in STORED_TABLES)


def _validate_keys(table: Table, rows: DataFrame) -> None:
    """Raise `ConstraintViolation` on duplicate or null primary keys, or nulls in required columns.

    Generated ids are packed into bitmaps of 64 consecutive ids to reduce shuffle size.
    """
    key = col(table.primary_key)
    bucket, bit_mask = key, lit(1)
    if table.generated_ids:
        bucket = shiftright(key, 6)
        bit_mask = expr(f"shiftleft(1L, int({table.primary_key} & 63))")
    valid_key_count = bit_count(
        bit_or(when(~any_null([table.primary_key, *table.required]), bit_mask))
    )
    bucket_counts_df = rows.groupBy(bucket).agg(
        (count("*") - zeroifnull(valid_key_count)).alias("broken")
    )
    invalid_count = bucket_counts_df.agg(F.sum("broken")).first()[0]
    if invalid_count:
        raise ConstraintViolation(
            f"{table.name}: {invalid_count} rows repeat a primary key or lack a required value"
        )


def _identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
