"""Reports on arrival board data missing from the flight table: reschedules, cancellations, cargo and codeshares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from kerbflow.extract.arrivals import (
    CANCELLED,
    DAILY_FLIGHT_KEY,
    extract_daily_listings,
    latest_listings,
    extract_listings,
)
from kerbflow.extract.responses import ARRIVALS, read_landed_responses
from kerbflow.functions.times import MINUTE, seconds_between
from kerbflow.operators.joins import skew_join
from kerbflow.runtime import materialize
from kerbflow.schemas import FLIGHT, SOURCE_COLUMN
from kerbflow.sources.folders import Folder
from kerbflow.sources.inputs import read_table

# A large arrival board spans several responses, so listings fetched within this interval may be from one snapshot.
SAME_FETCH_TOLERANCE = 15 * MINUTE


def classify_stored_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stored flight against rows with the same flight number, airport and day, adding `standing`.

    Recency is based on when a row's arrival time was last listed, according to its source metadata or a landed
    response; ids do not indicate recency. A row is 'current' if it has the day's only arrival time or is among the
    most recently listed, as both rows of a flight that lands twice are. It is 'superseded' if another time was listed
    more than `SAME_FETCH_TOLERANCE` later, and 'undecided' otherwise. If exactly one arrival time supersedes it, the
    `current` column holds the replacement row's `arrival_time` and `flight_id`.
    """
    join_keys = list(FLIGHT.natural_key)
    time = col("arrival_time")
    listed_at = col("listed_at")
    flights = read_table(spark, data_dir, FLIGHT, with_source=True).withColumns(
        {
            "arrival_date": time.cast("date"),
            "listed_at": col(SOURCE_COLUMN)["fetched_at"],
        }
    )
    if Folder(spark, data_dir).exists(ARRIVALS.table.folder):
        listings = extract_listings(read_landed_responses(spark, data_dir, ARRIVALS))
        last_seen = materialize(
            listings.groupBy(*join_keys).agg(F.max("fetched_at").alias("landed_at"))
        )
        flights = flights.join(last_seen, join_keys, "left").withColumn(
            "listed_at", greatest(listed_at, "landed_at")
        )

    daily_summary = flights.groupBy(*DAILY_FLIGHT_KEY).agg(
        (F.min(time) < F.max(time)).alias("contested"),
        F.max(struct(listed_at, time, "flight_id")).alias("newest"),
        max_by(
            time, struct(listed_at, col("arrival_date").cast("timestamp_ntz") - time)
        ).alias("newest_from"),
    )
    last_listed = col("newest.listed_at")
    is_stale = last_listed.isNotNull() & (
        listed_at.isNull() | (listed_at < last_listed - lit(SAME_FETCH_TOLERANCE))
    )
    status = when(
        col("contested").isNull() | (listed_at == last_listed), "current"
    ).when(is_stale, "superseded")
    replacement = when(
        is_stale & (col("newest_from") == col("newest.arrival_time")), col("newest")
    )
    return skew_join(
        flights, daily_summary.filter("contested"), DAILY_FLIGHT_KEY, "left"
    ).select(
        *FLIGHT.columns,
        status.otherwise("undecided").alias("standing"),
        replacement.alias("current"),
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in scheduled arrival time between fetches, which the flight table stores as extra rows."""
    per_fetch = (
        extract_daily_listings(read_landed_responses(spark, data_dir, ARRIVALS))
        .groupBy(*DAILY_FLIGHT_KEY, "response_id", "fetched_at")
        .agg(max_by("arrival_time", "position").alias("new_time"))
    )
    old, new = col("old_time"), col("new_time")
    # Each window partition holds one row per fetch for a single flight and day.
    fetch_window = Window.partitionBy(*DAILY_FLIGHT_KEY).orderBy(
        "fetched_at", "response_id"
    )
    with_previous = per_fetch.withColumn("old_time", lag(new).over(fetch_window))
    shift = seconds_between(old, new).alias("shift_seconds")
    return with_previous.filter(old != new).select(
        *DAILY_FLIGHT_KEY, "response_id", "fetched_at", old, new, shift
    )


def passenger_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passenger, cancelled, cargo and codeshare flights per airport and day."""
    flights = latest_listings(
        read_landed_responses(spark, data_dir, ARRIVALS),
        "flight_status",
        "is_cargo",
        "is_codeshare",
    )
    category = (
        when(col("flight_status") == CANCELLED, "cancelled")
        .when(col("is_cargo"), "cargo")
        .when(col("is_codeshare"), "codeshare")
        .otherwise("passenger")
    )
    counts = (
        count_if(col("kind") == name).alias(name)
        for name in ("cancelled", "cargo", "codeshare", "passenger")
    )
    return (
        flights.withColumn("kind", category)
        .groupBy("arrival_icao", "arrival_date")
        .agg(count("*").alias("flights"), *counts)
    )
