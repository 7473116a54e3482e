"""Data quality audits for stored rows that satisfy key constraints but would mislead planners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collate,
    count,
    count_if,
    inline,
    length,
    lit,
    log10,
    min_by,
    row_number,
    struct,
    trim,
    when,
)

from kerbflow.analytics.listings import classify_stored_flights
from kerbflow.analytics.population import get_yearly_population
from kerbflow.functions.times import time_bucket, time_bucket_start
from kerbflow.functions.weather import FORECAST_INTERVAL
from kerbflow.operators.groups import union_all, add_group_aggregates
from kerbflow.schemas import (
    AIRPORTS,
    CITY,
    CITY_LIST,
    FLIGHT,
    POPULATION,
    STORED_TABLES,
    WEATHER,
    Table,
)
from kerbflow.sources.inputs import read_table, read_tables

# A stray footnote digit inflates a population value about 10x. Real growth stays below half that ratio.
SUSPECT_RATIO = 5


def build_value_rules(table: Table) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair of a table to the condition that flags a violation."""
    time = col("forecast_time")
    domain_rules = {
        CITY: {
            ("latitude", "out_of_range"): F.abs("latitude") > 90,
            ("longitude", "out_of_range"): F.abs("longitude") > 180,
        },
        POPULATION: {("population_size", "out_of_range"): col("population_size") <= 0},
        WEATHER: {
            ("forecast_time", "off_grid"): time
            != time_bucket_start(
                time_bucket(time, FORECAST_INTERVAL), FORECAST_INTERVAL
            ),
            ("wind_speed", "out_of_range"): col("wind_speed") < 0,
            ("rain_prob", "out_of_range"): ~col("rain_prob").between(0, 1),
        },
    }
    return {
        **{
            (name, "missing_value"): col(name).isNull()
            for name in (table.primary_key, *table.required)
        },
        **{
            (name, "too_long"): length(name) > limit
            for name, limit in table.max_lengths.items()
        },
        **domain_rules.get(table, {}),
    }


def check_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored values that are missing, too long or out of range, using one scan per table."""

    def count_violations(table: Table) -> DataFrame:
        counts = [
            struct(
                lit(column).alias("column_name"),
                lit(rule).alias("rule"),
                count("*").alias("rows_checked"),
                count_if(is_violation).alias("violations"),
            )
            for (column, rule), is_violation in build_value_rules(table).items()
        ]
        counts_df = read_table(spark, data_dir, table).agg(
            array(*counts).alias("rules")
        )
        return counts_df.select(lit(table.name).alias("table_name"), inline("rules"))

    return union_all(map(count_violations, STORED_TABLES))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested or stored city names that differ from another only in case, accents or surrounding spaces.

    Loads match names exactly, so each variant becomes a separate city. The `preferred_name` is the variant stored
    first or, if none is stored, the first in sort order, preferring names without leading or trailing spaces.
    """
    city, city_list = read_tables(spark, data_dir, CITY, CITY_LIST)
    name = col("city_name")
    names_df = (
        city.unionByName(city_list, allowMissingColumns=True)
        .filter(trim(name) != "")
        .groupBy(name)
        .agg(F.min("city_id").alias("city_id"))
        .withColumn("loosely", collate(trim(name), "UNICODE_CI_AI"))
    )
    sort_key = struct(col("city_id").isNull(), "city_id", name != trim(name), name)
    variants_df = add_group_aggregates(
        names_df, ["loosely"], preferred_name=min_by(name, sort_key)
    )
    return variants_df.filter(name != col("preferred_name")).select(
        name, "city_id", "preferred_name"
    )


def implausible_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find population outliers of at least `SUSPECT_RATIO` times the city's median and suggest a correction.

    `usual_size` is the lower median of the city's yearly values. `suggested_size` scales away the extra digits.
    """
    size = col("population_size")
    median_size = col("usual_size")
    city_window = Window.partitionBy("city_id")
    is_median = row_number().over(city_window.orderBy(size)) == ceil(
        count("*").over(city_window) / 2
    )
    yearly_df = get_yearly_population(
        read_table(spark, data_dir, POPULATION)
    ).withColumn("middle", when(is_median, size))
    outliers_df = yearly_df.withColumn(
        "usual_size", F.max("middle").over(city_window)
    ).filter(size >= SUSPECT_RATIO * median_size)
    extra_digits = F.round(log10(size / median_size))
    suggested_size = (size / F.pow(lit(10), extra_digits).cast("decimal(11,0)")).cast(
        "decimal(10,2)"
    )
    return outliers_df.select(
        "city_id", "year", size, median_size, suggested_size.alias("suggested_size")
    )


def superseded_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights rescheduled by a later arrivals response, and flights whose status the responses cannot determine."""
    flagged_df = classify_stored_flights(spark, data_dir).filter(
        col("standing") != "current"
    )
    current_columns = (
        col("current")[name].alias(f"current_{name}")
        for name in ("flight_id", "arrival_time")
    )
    return flagged_df.select(
        "flight_id",
        "flight_num",
        "arrival_icao",
        "arrival_time",
        "standing",
        *current_columns,
    )


def stale_flight_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airport whose denormalized city name differs from the airport's current city name."""
    flight, airports, city = read_tables(spark, data_dir, FLIGHT, AIRPORTS, CITY)
    counts_df = flight.groupBy(
        "arrival_icao", col("city_name").alias("copied_name")
    ).agg(count("*").alias("flights"), F.max("arrival_time").alias("last_arrival"))
    joined_df = counts_df.join(airports, "arrival_icao").join(city, "city_id")
    stale_df = joined_df.filter(~col("copied_name").eqNullSafe(col("city_name")))
    return stale_df.select(
        "arrival_icao", "copied_name", "city_name", "flights", "last_arrival"
    )
