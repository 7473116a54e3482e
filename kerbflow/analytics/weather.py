"""Time series analytics on stored weather data and forecast drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    lower,
    nullif,
    sequence,
    struct,
    trim,
    try_divide,
    when,
)

from kerbflow.extract.forecasts import flatten_forecasts
from kerbflow.functions.times import (
    DAY,
    TICK,
    days_between,
    time_bucket,
    time_bucket_start,
)
from kerbflow.functions.weather import FORECAST_INTERVAL, is_rain_likely
from kerbflow.operators.groups import add_group_aggregates
from kerbflow.operators.sequences import add_lag_lead, sessionize
from kerbflow.runtime import materialize
from kerbflow.schemas import RECENCY_COLUMNS, WEATHER
from kerbflow.sources.inputs import read_table

# Each city's history is partitioned into time buckets of this width for sorting.
TIME_BUCKET_WIDTH = 2 * DAY


def with_final_forecast(blocks_df: DataFrame, *value_columns: str) -> DataFrame:
    """Add a `final` struct holding the latest forecast for each block's city and forecast time."""
    return add_group_aggregates(
        blocks_df,
        WEATHER.natural_key,
        final=F.max(struct(*RECENCY_COLUMNS, *value_columns)),
    )


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored forecasts per city and day, with the most frequent outlook."""
    forecast_date = col("forecast_time").cast("date").alias("forecast_date")
    outlook = nullif(lower(trim("outlook")), lit("")).alias("outlook")
    outlook_stats_df = (
        read_table(spark, data_dir, WEATHER)
        .groupBy("city_id", forecast_date, outlook)
        .agg(
            count("*").alias("blocks"),
            F.min("temperature").alias("coldest"),
            F.max("temperature").alias("warmest"),
            F.sum("temperature").alias("degrees"),
            count("temperature").alias("readings"),
            F.max("wind_speed").alias("windiest"),
            F.max("rain_prob").alias("wettest"),
        )
    )
    outlook_sort_key = when(
        col("outlook").isNotNull(), struct(-col("blocks"), "outlook")
    )
    return outlook_stats_df.groupBy("city_id", "forecast_date").agg(
        F.sum("blocks").alias("blocks"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        try_divide(F.sum("degrees"), F.sum("readings")).alias("mean_temperature"),
        F.max("windiest").alias("max_wind_speed"),
        F.max("wettest").alias("max_rain_prob"),
        F.min(outlook_sort_key)["outlook"].alias("main_outlook"),
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous periods of likely rain, when vehicles can be collected at little loss."""
    forecast_time = col("forecast_time")
    blocks_df = read_table(spark, data_dir, WEATHER).select(
        "city_id",
        forecast_time.alias("first_time"),
        forecast_time.alias("last_time"),
        lit(1).alias("blocks"),
        col("rain_prob").alias("max_rain_prob"),
    )
    aggregations = {"blocks": F.sum, "max_rain_prob": F.max}
    return sessionize(
        blocks_df,
        ["city_id"],
        "first_time",
        "last_time",
        FORECAST_INTERVAL,
        TIME_BUCKET_WIDTH,
        aggregations,
        member=is_rain_likely("max_rain_prob"),
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three-hour blocks missing from each city's history, with forward-filled values."""
    lag_columns = {
        "previous_time": col("forecast_time"),
        "last_temperature": col("temperature"),
        "last_rain_prob": col("rain_prob"),
    }
    lagged_df = add_lag_lead(
        read_table(spark, data_dir, WEATHER),
        ["city_id"],
        ["forecast_time", "weather_id"],
        TIME_BUCKET_WIDTH,
        lag_columns,
    )
    gap_start = time_bucket(col("previous_time"), FORECAST_INTERVAL) + 1
    gap_end = time_bucket(col("forecast_time") - lit(TICK), FORECAST_INTERVAL)
    missing_df = lagged_df.filter(gap_start <= gap_end).withColumn(
        "block", explode(sequence(gap_start, gap_end))
    )
    return missing_df.select(
        "city_id",
        time_bucket_start(col("block"), FORECAST_INTERVAL).alias("missing_time"),
        "previous_time",
        col("forecast_time").alias("next_time"),
        "last_temperature",
        "last_rain_prob",
    )


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much earlier forecasts differ from the final one, by city and lead time in whole days."""
    metric_columns = ["temperature", "rain_prob"]
    fetched_at = col("fetched_at")
    forecast_time = col("forecast_time")
    blocks_df = materialize(
        flatten_forecasts(spark, data_dir).select(
            *WEATHER.natural_key, *RECENCY_COLUMNS, *metric_columns
        )
    )
    valid_df = blocks_df.dropna(subset=metric_columns).filter(
        forecast_time >= fetched_at
    )
    earlier_df = with_final_forecast(valid_df, *metric_columns).filter(
        fetched_at < col("final.fetched_at")
    )
    abs_change = F.abs(col("temperature") - col("final.temperature"))
    return earlier_df.groupBy(
        "city_id",
        floor(days_between(fetched_at, forecast_time)).cast("int").alias("lead_days"),
    ).agg(
        count("*").alias("comparisons"),
        avg(abs_change).alias("mean_abs_change"),
        F.max(abs_change).alias("max_abs_change"),
        count_if(is_rain_likely() != is_rain_likely("final.rain_prob")).alias(
            "rain_flips"
        ),
    )
