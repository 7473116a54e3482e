"""Extract ICAO codes from landed searches for airports near each city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from kerbflow.extract.responses import (
    AIRPORT_SEARCHES,
    explode_items_for_audit,
    explode_feed_items,
    read_landed_responses,
    with_known_city_flag,
    with_rejection_reason,
)
from kerbflow.functions.variants import string_value
from kerbflow.operators.constraints import constraint_violation_reason
from kerbflow.operators.joins import skew_join
from kerbflow.schemas import AIRPORTS, CITY
from kerbflow.sources.inputs import read_table


def extract_airports(responses_df: DataFrame, city_df: DataFrame) -> DataFrame:
    """Return one row per ICAO code in each valid search response for a known city. Codes are not normalized."""
    airports_df = _with_icao_code(
        explode_feed_items(responses_df, AIRPORT_SEARCHES)
    ).filter(col("arrival_icao").isNotNull())
    joined_df = skew_join(
        airports_df, city_df.select("city_id", "city_name"), ["city_id"]
    )
    return joined_df.select(
        "response_id", "position", "city_id", "city_name", "fetched_at", "arrival_icao"
    )


def audit_airports(responses_df: DataFrame, city_df: DataFrame) -> DataFrame:
    """Return every listed airport, failed search and empty search with its rejection `reason`, if any."""
    item_reason = coalesce(
        when(col("arrival_icao").isNull(), "no_code"),
        constraint_violation_reason(AIRPORTS, ["arrival_icao"]),
        when(~col("known_city"), "unknown_city"),
    )
    airports_df = with_known_city_flag(
        _with_icao_code(explode_items_for_audit(responses_df, AIRPORT_SEARCHES)),
        city_df,
    )
    columns = [
        "response_id",
        "position",
        "city_id",
        "fetched_at",
        "arrival_icao",
        "readable",
        "reason",
        "raw",
    ]
    return with_rejection_reason(airports_df, item_reason).select(*columns)


def read_discovered_airports(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the distinct values of `columns` across all airport search results."""
    responses_df = read_landed_responses(spark, data_dir, AIRPORT_SEARCHES)
    return (
        extract_airports(responses_df, read_table(spark, data_dir, CITY))
        .select(*columns)
        .distinct()
    )


def flatten_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed airport searches into one row per city, fetch and airport code."""
    return read_discovered_airports(spark, data_dir, "*")


def _with_icao_code(items_df: DataFrame) -> DataFrame:
    return items_df.withColumn(
        "arrival_icao", nullif(string_value(col("item.icao")), lit(""))
    )
