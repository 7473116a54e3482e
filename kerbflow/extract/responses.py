"""Shared helpers for the three JSON feeds: validate responses and explode their item arrays.

Exploding requires no shuffle, so it works for both batch and streaming. Duplicate responses produce duplicate items.
Jobs that keep one row per key remove them implicitly; the others deduplicate the typed rows, so raw response
bodies are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode_outer,
    struct,
    to_json,
    try_variant_get,
    when,
)

from kerbflow.functions.variants import is_valid_json_object, parse_json_with_sentinel
from kerbflow.operators.groups import union_all
from kerbflow.operators.joins import skew_join
from kerbflow.schemas import (
    AIRPORT_RESPONSES,
    ARRIVAL_RESPONSES,
    FORECAST_RESPONSES,
    Table,
)
from kerbflow.sources.inputs import read_fetches
from kerbflow.sources.outputs import write_output

HTTP_OK = 200
HTTP_NO_CONTENT = 204
HTTP_THROTTLED = 429

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class Feed:
    """A feed's landing table, request key, JSON array field name and item read schema."""

    name: str
    table: Table
    key: str
    list_name: str
    item_shape: str


FORECASTS = Feed(
    "forecast",
    FORECAST_RESPONSES,
    "city_id",
    "list",
    """struct<
        dt_txt: variant,
        weather: array<struct<description: variant>>,
        main: struct<temp: variant, feels_like: variant>,
        wind: struct<speed: variant>,
        pop: variant
    >""",
)
AIRPORT_SEARCHES = Feed(
    "airport", AIRPORT_RESPONSES, "city_id", "items", "struct<icao: variant>"
)
ARRIVALS = Feed(
    "arrival",
    ARRIVAL_RESPONSES,
    "arrival_icao",
    "arrivals",
    """struct<
        number: variant,
        departure: struct<airport: struct<icao: variant>>,
        arrival: struct<scheduledTime: struct<local: variant>>,
        airline: struct<name: variant>,
        status: variant,
        isCargo: variant,
        isCodeshare: variant
    >""",
)
FEEDS = (FORECASTS, AIRPORT_SEARCHES, ARRIVALS)

# The cheapest item schema to parse, for jobs that only count array elements.
PLACEHOLDER_ITEM_SCHEMA = "boolean"


def read_landed_responses(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's landing table without deduplicating."""
    return read_fetches(spark, data_dir, feed.table)


def select_feed_responses(landing_df: DataFrame, feed: Feed) -> DataFrame:
    """Filter the combined landing table to one feed and convert it to that feed's table schema."""
    request_key = col("request_key").cast(feed.table.columns[feed.key])
    return (
        landing_df.filter(col("feed") == feed.name)
        .withColumn(feed.key, request_key)
        .select(*feed.table.columns)
    )


def with_document(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `document` and a `readable` flag (HTTP 200 with a single well-formed JSON object as the body)."""
    # JSON allows duplicate keys. Spark treats them as malformed by default; with this config it keeps the last value.
    # Spark reads the config at execution time, so it must stay set. A value already set by the caller is preserved.
    conf = responses_df.sparkSession.conf
    conf.set(ALLOW_DUPLICATE_KEYS_CONF, conf.get(ALLOW_DUPLICATE_KEYS_CONF, "true"))
    body = col("body")
    parsed_df = responses_df.withColumn(
        "document", when(col("status") == HTTP_OK, parse_json_with_sentinel(body))
    )
    return parsed_df.withColumn("readable", is_valid_json_object(body, col("document")))


def with_verdict(responses_df: DataFrame, feed: Feed, item_schema: str) -> DataFrame:
    """Add each response's validation result as `verdict` and, if it is 'ok', its `items` parsed with `item_schema`."""
    items = try_variant_get(
        "document", f"$[0].{feed.list_name}", f"array<{item_schema}>"
    )
    status = col("status")
    verdict = (
        when(status.isNull(), "no_answer")
        .when(status == HTTP_NO_CONTENT, "no_content")
        .when(status != HTTP_OK, "bad_status")
        .when(~col("readable"), "bad_json")
        .when(col("items").isNull(), "no_list")
        .otherwise("ok")
    )
    parsed_df = with_document(responses_df).withColumn(
        "items", when(col("readable"), items)
    )
    return parsed_df.withColumn("verdict", verdict).drop("document")


def explode_feed_items(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid responses into one row per element, with its `position` and an `item` with variant leaf fields."""
    validated_df = with_verdict(
        responses_df.filter(col("status") == HTTP_OK), feed, feed.item_shape
    )
    # With a non-outer explode, Spark infers a filter on the array size, which parses every body two more times.
    items_df = validated_df.select(
        "response_id",
        feed.key,
        "fetched_at",
        posexplode_outer("items").alias("position", "item"),
    )
    return items_df.filter(col("position").isNotNull())


def explode_items_for_audit(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode items like `explode_feed_items`, keeping the audit columns that `with_rejection_reason` needs.

    A failed or empty response produces one row with a null position.
    """
    validated_df = with_verdict(responses_df, feed, "variant")
    rejected_body = when(col("verdict") != "ok", col("body")).alias("body")
    metadata_columns = [
        name for name in validated_df.columns if name not in ("body", "items")
    ]
    elements_df = validated_df.select(*metadata_columns, rejected_body, "items").select(
        *metadata_columns,
        "body",
        posexplode_outer("items").alias("position", "element"),
    )
    return elements_df.withColumn(
        "item", try_variant_get("element", "$", feed.item_shape)
    )


def with_columns_evaluated_once(items_df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns through a single-row explode so that downstream filters do not recompute them."""
    return items_df.select(
        "*", inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
    )


def with_rejection_reason(audit_df: DataFrame, item_reason: Column) -> DataFrame:
    """Add the rejection `reason` and the `raw` element or body. Both are null for rows that are not rejected."""
    reason = when(col("verdict") != "ok", col("verdict")).when(
        col("position").isNotNull(), item_reason
    )
    raw_payload = when(col("reason").isNotNull(), coalesce(to_json("element"), "body"))
    return (
        audit_df.withColumn("reason", reason)
        .withColumn("raw", raw_payload)
        .drop("verdict", "body", "element", "item")
    )


def with_known_city_flag(items_df: DataFrame, city_df: DataFrame) -> DataFrame:
    """Add a `known_city` flag indicating whether the item's `city_id` exists in the city table."""
    joined_df = skew_join(
        items_df,
        city_df.select("city_id", lit(True).alias("known_city")),
        ["city_id"],
        "left",
    )
    return joined_df.withColumn("known_city", col("known_city").isNotNull())


def route_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every landed response as usable or rejected, with the rejection reason.

    Responses are written with their bodies to the `route=usable` and `route=rejected` partitions in one pass
    without a shuffle, so duplicates in the landing table are written too. The returned DataFrame is deduplicated.
    """

    def route_feed(feed: Feed) -> DataFrame:
        return with_verdict(
            read_landed_responses(spark, data_dir, feed), feed, PLACEHOLDER_ITEM_SCHEMA
        ).select(
            lit(feed.name).alias("feed"),
            "response_id",
            col(feed.key).cast("string").alias("request_key"),
            "fetched_at",
            "status",
            "verdict",
            array_size("items").alias("item_count"),
            "body",
            when(col("verdict") == "ok", "usable").otherwise("rejected").alias("route"),
        )

    routed_df = write_output(
        union_all(map(route_feed, FEEDS)),
        output_dir,
        "routed_responses",
        partition_by="route",
    )
    return routed_df.drop("body", "route").distinct()
