"""Readers for raw fetcher output in the landing zone: one HTML file per page, and responses as JSON Lines."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    first,
    floor,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from kerbflow.operators.groups import union_all
from kerbflow.runtime import run_concurrently, materialize

RESPONSE_LINE_SCHEMA = "response_id bigint, request_key string, fetched_at timestamp_ntz, status int, body string"
RESPONSES_PER_FILE = 20_000


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each UTF-8 `<page_id>.html` file as one row with its full content and size in bytes."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.html", recursiveFileLookup=True)
        .load(folder)
    )
    return files.select(
        regexp_extract("path", r"([^/]*)\.html\z", 1)
        .try_cast("bigint")
        .alias("page_id"),
        col("content").cast("string").alias("html"),
        col("length").alias("n_bytes"),
    )


def read_response_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per JSON line, capturing the raw text of truncated or otherwise corrupt records in `torn_line`."""
    reader = spark.read.schema(f"{RESPONSE_LINE_SCHEMA}, torn_line string").option(
        "columnNameOfCorruptRecord", "torn_line"
    )
    return reader.json(folder).select(
        "*", col("_metadata.file_path").alias("file_name")
    )


def ingest_response_folders(
    spark: SparkSession, folders_by_feed: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Ingest each feed's JSON Lines folder into a single new landing table and read it back.

    Deduplicated responses go to `<output_dir>/responses` with their count in `copies`, partitioned by feed and
    fetch date. Corrupt records are quarantined in `<output_dir>/torn_lines` with their source file names.
    """
    raw_records = union_all(
        read_response_lines(spark, folder).withColumn("feed", lit(feed))
        for feed, folder in folders_by_feed.items()
    )
    is_corrupt = col("torn_line").isNotNull()
    payload_columns = ["request_key", "fetched_at", "status", "body"]
    # A single shuffle both co-locates duplicates and groups rows by output file.
    file_bucket = when(is_corrupt, xxhash64("file_name")).otherwise(
        floor(col("response_id") / RESPONSES_PER_FILE)
    )
    shuffle_keys = {
        "feed": col("feed"),
        "fetch_date": col("fetched_at").cast("date"),
        "run": file_bucket,
    }
    deduplicated = materialize(
        raw_records.withColumns(
            {**shuffle_keys, "file_name": when(is_corrupt, col("file_name"))}
        )
        .repartition(*shuffle_keys)
        .groupBy(*shuffle_keys, "response_id", "torn_line", "file_name")
        .agg(
            *(first(name).alias(name) for name in payload_columns),
            count("*").alias("copies"),
        )
    )
    output_columns = ["feed", "response_id", *payload_columns, "copies"]
    responses = deduplicated.filter(~is_corrupt).select(*output_columns, "fetch_date")
    corrupt_records = deduplicated.filter(is_corrupt).select(
        "feed", "file_name", "torn_line", "copies"
    )
    response_writer = responses.write.partitionBy("feed", "fetch_date")
    run_concurrently(
        spark,
        [
            partial(response_writer.parquet, f"{output_dir}/responses"),
            partial(corrupt_records.write.parquet, f"{output_dir}/torn_lines"),
        ],
    )
    return (
        spark.read.schema(responses.schema)
        .parquet(f"{output_dir}/responses")
        .select(*output_columns)
    )
