"""Data quality checks for duplicate or null keys, foreign key violations and invalid feed items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from kerbflow.extract.airports import audit_airports
from kerbflow.extract.arrivals import audit_listings, flatten_arrivals
from kerbflow.extract.forecasts import audit_forecast_blocks, flatten_forecasts
from kerbflow.extract.responses import (
    AIRPORT_SEARCHES,
    ARRIVALS,
    FORECASTS,
    read_landed_responses,
)
from kerbflow.operators.constraints import any_null, count_by_key, find_orphans
from kerbflow.operators.groups import union_all
from kerbflow.runtime import materialize
from kerbflow.schemas import CITY, FLIGHT, STORED_TABLES, WEATHER, Table
from kerbflow.sources.inputs import read_table, read_tables
from kerbflow.sources.outputs import write_output


def check_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the primary and natural keys of the stored tables and of the incoming batches.

    Returns one row per check, and writes the duplicate key values with their counts to `repeated_keys`.
    """
    checks = [
        (
            "forecast_batch",
            "natural",
            flatten_forecasts(spark, data_dir),
            WEATHER.natural_key,
        ),
        (
            "arrival_batch",
            "natural",
            flatten_arrivals(spark, data_dir),
            FLIGHT.natural_key,
        ),
    ]
    for table in STORED_TABLES:
        df = read_table(spark, data_dir, table)
        checks.append((table.name, "primary", df, [table.primary_key]))
        if table.natural_key:
            checks.append((table.name, "natural", df, table.natural_key))

    key_counts_df = materialize(
        union_all(_summarize_key_counts(*check) for check in checks)
    )
    is_duplicate = col("key_value").isNotNull()
    row_count = col("holders")
    write_output(
        key_counts_df.filter(is_duplicate).drop("has_null"), output_dir, "repeated_keys"
    )

    labels = [
        struct(lit(name).alias("table_name"), lit(kind).alias("key_kind"))
        for name, kind, _, _ in checks
    ]
    all_checks_df = spark.tvf.inline(array(*labels))
    return (
        key_counts_df.unionByName(all_checks_df, allowMissingColumns=True)
        .groupBy("table_name", "key_kind")
        .agg(
            zeroifnull(F.sum(row_count)).alias("rows_checked"),
            zeroifnull(F.sum(when(col("has_null"), row_count))).alias("null_key_rows"),
            count_if(is_duplicate).alias("repeated_keys"),
            zeroifnull(F.sum(when(is_duplicate, row_count - 1))).alias("surplus_rows"),
        )
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a city or airport that does not exist."""

    def find_violations(table: Table) -> DataFrame:
        foreign_key = table.parent.primary_key
        return find_orphans(
            *read_tables(spark, data_dir, table, table.parent), foreign_key
        ).select(
            lit(table.name).alias("table_name"),
            col(table.primary_key).cast("string").alias("row_key"),
            col(foreign_key).cast("string").alias("missing_key"),
        )

    return union_all(find_violations(table) for table in STORED_TABLES if table.parent)


def quarantine_feed_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every forecast block, airport and arrival that fails validation for its table, with the reason.

    The results are written to `feed_quarantine` together with each item's raw JSON.
    """
    city = read_table(spark, data_dir, CITY)
    audits_by_feed = {
        FORECASTS: audit_forecast_blocks(
            read_landed_responses(spark, data_dir, FORECASTS), city, verbatim=True
        ),
        AIRPORT_SEARCHES: audit_airports(
            read_landed_responses(spark, data_dir, AIRPORT_SEARCHES), city
        ),
        ARRIVALS: audit_listings(read_landed_responses(spark, data_dir, ARRIVALS)),
    }
    invalid_df = union_all(
        audit_df.select(
            lit(feed.name).alias("feed"), "response_id", "position", "reason", "raw"
        )
        for feed, audit_df in audits_by_feed.items()
    ).dropna(subset=["position", "reason"])
    return write_output(invalid_df.distinct(), output_dir, "feed_quarantine").drop(
        "raw"
    )


def _summarize_key_counts(
    table_name: str, key_kind: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a row count per duplicate key, plus one total for unique keys and one for keys containing a null."""
    has_null = any_null(key_columns)
    duplicate_key = when(~has_null & (col("holders") > 1), struct(*key_columns))
    key_json = to_json(
        "key_value", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return (
        count_by_key(df, key_columns)
        .groupBy(has_null.alias("has_null"), duplicate_key.alias("key_value"))
        .agg(F.sum("holders").alias("holders"))
        .withColumn("key_value", key_json)
        .select(
            lit(table_name).alias("table_name"), lit(key_kind).alias("key_kind"), "*"
        )
    )
