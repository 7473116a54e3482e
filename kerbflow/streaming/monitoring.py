"""Streaming queries that monitor feed health and bursts of failed requests."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from kerbflow.extract.responses import (
    FEEDS,
    HTTP_NO_CONTENT,
    HTTP_OK,
    HTTP_THROTTLED,
    with_document,
)
from kerbflow.functions.times import HOUR, time_bucket, time_bucket_start
from kerbflow.operators.groups import union_all
from kerbflow.schemas import ARRIVAL_RESPONSES, DailyPartitioning, Table
from kerbflow.sources.warehouse import CommitInfo, Warehouse
from kerbflow.streaming.runner import Streams, replay

OUTCOMES = ("usable", "no_content", "throttled", "failed")
BURST_GAP = timedelta(minutes=10)

FEED_HEALTH = Table(
    "feed_health",
    {
        "feed": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("responses", *OUTCOMES), "bigint"),
    },
    natural_key=("feed", "hour_start"),
    layout=DailyPartitioning("hour_start", "fetch_date"),
)

# Partitioned by end date, so every burst that a new failure could extend is in the most recent partitions.
FAILURE_BURSTS = Table(
    "failure_bursts",
    {
        "arrival_icao": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "failures": "bigint",
        "throttled": "bigint",
    },
    natural_key=("arrival_icao", "first_at"),
    layout=DailyPartitioning("last_at", "last_date"),
)


def follow_feed_health(streams: Streams) -> StreamingQuery:
    """Maintain `feed_health`: hourly counts of each feed's distinct responses, by outcome."""
    status = col("status")
    outcome = (
        when(col("readable"), "usable")
        .when(status == HTTP_NO_CONTENT, "no_content")
        .when(status == HTTP_THROTTLED, "throttled")
        .otherwise("failed")
    )
    hour_start = time_bucket_start(time_bucket(col("fetched_at"), HOUR), HOUR)
    responses = union_all(
        with_document(streams.read(feed.table)).select(
            lit(feed.name).alias("feed"),
            "response_id",
            hour_start.alias("hour_start"),
            outcome.alias("outcome"),
        )
        for feed in FEEDS
    )
    outcome_counts = (count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    by_feed_hour = responses.dropDuplicates(["feed", "response_id"]).groupBy(
        *FEED_HEALTH.natural_key
    )
    return streams.keep(
        FEED_HEALTH, by_feed_hour.agg(count("*").alias("responses"), *outcome_counts)
    )


def follow_failure_bursts(streams: Streams) -> StreamingQuery:
    """Maintain `failure_bursts`: each airport's failed requests, sessionized with a maximum gap of ten minutes.

    Without a watermark, Spark's session windows would emit the full history in every batch. Instead, the stream
    deduplicates failures and the sink merges them into the stored bursts exactly once, using the batch id.
    """
    status = col("status")
    failed_responses = streams.read(ARRIVAL_RESPONSES).filter(
        status.isNull() | ~status.isin(HTTP_OK, HTTP_NO_CONTENT)
    )
    failures = failed_responses.drop("body").dropDuplicates(["response_id"])
    return streams.accumulate(
        FAILURE_BURSTS,
        failures,
        _bucket_failures,
        partial(_extend_bursts, streams.warehouse),
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds, and return their hourly response, throttling and failure counts."""
    return replay(
        spark, data_dir, [feed.table for feed in FEEDS], follow_feed_health
    ).read(FEED_HEALTH)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw arrival responses, and return each airport's bursts of failed requests."""
    return replay(spark, data_dir, [ARRIVAL_RESPONSES], follow_failure_bursts).read(
        FAILURE_BURSTS
    )


def _bucket_failures(failures: DataFrame) -> DataFrame:
    """Pre-aggregate failures into `BURST_GAP` buckets (at most 144 per airport per day), each within a single burst."""
    return (
        failures.groupBy("arrival_icao", time_bucket(col("fetched_at"), BURST_GAP))
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("failures"),
            count_if(col("status") == HTTP_THROTTLED).alias("throttled"),
        )
        .select(*FAILURE_BURSTS.columns)
    )


def _extend_bursts(
    warehouse: Warehouse, pieces: DataFrame, new_days: list[str], step: str
) -> CommitInfo:
    lookback_ordinal = date.fromisoformat(min(new_days)).toordinal() - 1
    affected_days = [
        day
        for day in warehouse.partitions(FAILURE_BURSTS)
        if date.fromisoformat(day).toordinal() >= lookback_ordinal
    ]
    airport_window = Window.partitionBy("arrival_icao").orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bursts = (
        warehouse.read(FAILURE_BURSTS, affected_days)
        .unionByName(pieces)
        .withColumn(
            "starts",
            when(col("first_at") - previous_max_end <= lit(BURST_GAP), 0).otherwise(1),
        )
        .withColumn("burst", F.sum("starts").over(airport_window))
        .groupBy("arrival_icao", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("failures").alias("failures"),
            F.sum("throttled").alias("throttled"),
        )
    )
    return warehouse.replace(FAILURE_BURSTS, bursts, affected_days, step=step)
