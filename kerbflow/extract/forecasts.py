"""Extract three-hour forecast blocks from landed five-day forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, struct, to_json, when

from kerbflow.extract.responses import (
    FORECASTS,
    explode_items_for_audit,
    explode_feed_items,
    read_landed_responses,
    with_known_city_flag,
    with_columns_evaluated_once,
    with_rejection_reason,
)
from kerbflow.functions.times import FORECAST_TIME_PATTERN, parse_wall_clock
from kerbflow.functions.variants import (
    is_number_or_null,
    is_string_or_null,
    number_value,
)
from kerbflow.operators.constraints import constraint_violation_reason
from kerbflow.schemas import WEATHER

BLOCK_COLUMNS = (
    "response_id",
    "position",
    "city_id",
    "fetched_at",
    "forecast_time",
    *WEATHER.value_columns,
)


def extract_forecast_blocks(responses_df: DataFrame) -> DataFrame:
    """Return one typed row per complete forecast block in each valid response."""
    return (
        _with_block_columns(explode_feed_items(responses_df, FORECASTS))
        .filter("complete")
        .select(*BLOCK_COLUMNS)
    )


def audit_forecast_blocks(
    responses_df: DataFrame, city_df: DataFrame, verbatim: bool = False
) -> DataFrame:
    """Return every block and failed response with its `reason` for rejection from the weather table, if any.

    The city is validated last, on the typed rows, so `raw` holds the parsed values for an otherwise valid block
    with an unknown city. Set `verbatim` to keep the original instead, which carries every block's JSON through
    the city join.
    """
    item_reason = coalesce(
        when(~col("complete"), "incomplete"),
        constraint_violation_reason(WEATHER, WEATHER.value_columns),
    )
    blocks_df = _with_block_columns(
        explode_items_for_audit(responses_df, FORECASTS)
    ).withColumn("original", col("element"))
    payload = (
        col("original") if verbatim else struct("forecast_time", *WEATHER.value_columns)
    )
    is_unknown_city = (
        col("reason").isNull() & col("position").isNotNull() & ~col("known_city")
    )
    return with_known_city_flag(
        with_rejection_reason(blocks_df, item_reason), city_df
    ).select(
        *BLOCK_COLUMNS,
        when(is_unknown_city, "unknown_city").otherwise(col("reason")).alias("reason"),
        when(is_unknown_city, to_json(payload)).otherwise(col("raw")).alias("raw"),
    )


def flatten_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed forecast responses into one typed row per city, fetch and three-hour block."""
    return extract_forecast_blocks(
        read_landed_responses(spark, data_dir, FORECASTS)
    ).distinct()


def _with_block_columns(items_df: DataFrame) -> DataFrame:
    """Add the typed forecast columns. `complete` requires a valid timestamp and all value fields (nulls allowed)."""
    forecast_time = parse_wall_clock(
        col("item.dt_txt").try_cast("string"), FORECAST_TIME_PATTERN
    )
    outlook = get("item.weather", 0)["description"]
    numeric_fields = {
        "temperature": col("item.main.temp"),
        "feels_like": col("item.main.feels_like"),
        "wind_speed": col("item.wind.speed"),
        "rain_prob": col("item.pop"),
    }
    is_complete = col("forecast_time").isNotNull() & is_string_or_null(outlook)
    for field in numeric_fields.values():
        is_complete &= is_number_or_null(field)
    numeric_columns = {
        name: number_value(field) for name, field in numeric_fields.items()
    }
    typed_df = with_columns_evaluated_once(
        items_df, forecast_time=forecast_time
    ).withColumns({"outlook": outlook.try_cast("string"), **numeric_columns})
    return typed_df.withColumn("complete", is_complete.eqNullSafe(True))
