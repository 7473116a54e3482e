"""Full refresh of the airports table from the latest search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from kerbflow.extract.airports import audit_airports
from kerbflow.extract.responses import AIRPORT_SEARCHES, read_landed_responses
from kerbflow.loads.quarantine import is_rejected, reject_dates, set_aside
from kerbflow.operators.groups import latest_per_key, add_group_aggregates
from kerbflow.runtime import run_concurrently, materialize, materialize_with_metrics
from kerbflow.schemas import AIRPORTS, CITY, FLIGHT
from kerbflow.sources.inputs import read_table, read_tables
from kerbflow.sources.warehouse import CommitInfo, Warehouse


def get_current_airports(audited: DataFrame, city: DataFrame) -> DataFrame:
    """Return the ICAO codes from each city's latest readable search response, even if that response is empty.

    The code is the table's primary key, so it is assigned the minimum `city_id` among the cities that list it and
    any cities with the same name.
    """
    searches = audited.filter("readable").select("city_id", "fetched_at", "response_id")
    latest = latest_per_key(
        searches, ["city_id"], ["fetched_at", "response_id"]
    ).select("response_id")
    codes = audited.filter(~is_rejected() & col("arrival_icao").isNotNull()).join(
        latest, "response_id", "left_semi"
    )
    city_lookup = add_group_aggregates(city, ["city_name"], first_id=F.min("city_id"))
    return (
        codes.join(city_lookup, "city_id")
        .groupBy("arrival_icao")
        .agg(F.min("first_id").alias("city_id"))
    )


def replace_airports(
    warehouse: Warehouse, responses: DataFrame, city: DataFrame
) -> CommitInfo:
    """Overwrite the airports table, and quarantine failed searches and invalid codes."""
    warehouse.recover(AIRPORTS)
    audited, metrics = materialize_with_metrics(
        audit_airports(responses, city),
        rejected=count("reason"),
        dates=reject_dates(AIRPORTS),
    )
    commit_info, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(
                AIRPORTS,
                get_current_airports(audited, city),
                counts={"airports": count("*")},
            ),
            lambda: set_aside(
                warehouse, AIRPORTS, audited, "response_id", "city_id", metrics["dates"]
            ),
        ],
    )
    return {**commit_info, "rejected": metrics["rejected"]}


def refresh_airports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the airports table from each city's latest search results and return it."""
    warehouse = Warehouse.copy_of(spark, data_dir, [AIRPORTS], output_dir)
    replace_airports(
        warehouse,
        read_landed_responses(spark, data_dir, AIRPORT_SEARCHES),
        read_table(spark, data_dir, CITY),
    )
    return warehouse.read(AIRPORTS)


def airport_replace_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports a refresh would add, drop or move, with the number of stored flights affected."""
    city, existing_airports, flight = read_tables(
        spark, data_dir, CITY, AIRPORTS, FLIGHT
    )
    audited = materialize(
        audit_airports(
            read_landed_responses(spark, data_dir, AIRPORT_SEARCHES), city
        ).drop("raw")
    )
    old = existing_airports.select(
        "arrival_icao",
        col("city_id").alias("old_city_id"),
        lit(True).alias("is_stored"),
    )
    new = get_current_airports(audited, city).withColumnRenamed(
        "city_id", "new_city_id"
    )
    change_kind = (
        when(col("is_stored").isNull(), "added")
        .when(col("new_city_id").isNull(), "dropped")
        .when(~col("old_city_id").eqNullSafe(col("new_city_id")), "moved")
    )
    changes = (
        old.join(new, "arrival_icao", "full")
        .withColumn("change_kind", change_kind)
        .dropna(subset="change_kind")
    )
    impact = changes.join(
        flight.groupBy("arrival_icao").count(), "arrival_icao", "left"
    )
    stored_flights = zeroifnull("count").alias("stored_flights")
    return impact.select(
        "arrival_icao", "change_kind", "old_city_id", "new_city_id", stored_flights
    )
