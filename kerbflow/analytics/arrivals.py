"""Reports on arrival time patterns and flight origins.

Flights are pre-aggregated per airport before any join or window, so hub airports do not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    weekday,
    when,
    zeroifnull,
)

from kerbflow.analytics.flight_weather import filter_airports_with_city
from kerbflow.analytics.listings import classify_stored_flights
from kerbflow.analytics.population import get_latest_population
from kerbflow.functions.times import HOUR, TICK, week_start
from kerbflow.operators.groups import top_per_key
from kerbflow.schemas import AIRPORTS, CITY, FLIGHT, POPULATION, UNKNOWN_ORIGIN
from kerbflow.sources.inputs import read_table, read_tables

# A day's baseline is the mean for the same weekday over this many prior weeks. Low-volume baselines are not used.
BASELINE_WEEKS = 4
MIN_BASELINE_ARRIVALS = 5
SURGE_FACTOR = 1.5
SLUMP_FACTOR = 0.5


def is_airport_code(column: str) -> Column:
    return ~col(column).isin("", UNKNOWN_ORIGIN)


def count_arrivals_per_city(
    flight: DataFrame, airports: DataFrame, **group_cols: Column
) -> DataFrame:
    """Count `arrivals` by city and the named grouping expressions."""
    per_airport = flight.groupBy(
        "arrival_icao", *(expr.alias(name) for name, expr in group_cols.items())
    ).count()
    return (
        per_airport.join(filter_airports_with_city(airports), "arrival_icao")
        .groupBy("city_id", *group_cols)
        .agg(F.sum("count").alias("arrivals"))
    )


def count_timed_arrivals_per_city(
    spark: SparkSession, data_dir: str, **group_cols: Column
) -> DataFrame:
    """Apply `count_arrivals_per_city` to stored flights with a non-null arrival time."""
    flight, airports = read_tables(spark, data_dir, FLIGHT, AIRPORTS)
    return count_arrivals_per_city(
        flight.filter(col("arrival_time").isNotNull()), airports, **group_cols
    )


def count_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count `arrivals` by city and `arrival_date`. Dates without arrivals are omitted."""
    return count_timed_arrivals_per_city(
        spark, data_dir, arrival_date=col("arrival_time").cast("date")
    )


def arrivals_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's arrivals per active day per million inhabitants."""
    city, population = read_tables(spark, data_dir, CITY, POPULATION)
    totals = (
        count_daily_arrivals(spark, data_dir)
        .groupBy("city_id")
        .agg(F.sum("arrivals").alias("total"), F.count("*").alias("days"))
    )
    joined = city.join(totals, "city_id", "left").join(
        get_latest_population(population), "city_id", "left"
    )
    return joined.select(
        "city_id",
        "city_name",
        zeroifnull("total").alias("arrivals"),
        zeroifnull("days").alias("active_days"),
        "population_size",
        col("year").alias("population_year"),
        (col("total") / col("days") / col("population_size").cast("double")).alias(
            "daily_per_million"
        ),
    )


def arrival_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's arrival distribution by weekday (Monday is 1) and local hour."""
    hourly_counts = count_timed_arrivals_per_city(
        spark,
        data_dir,
        day_of_week=weekday("arrival_time") + 1,
        hour_of_day=hour("arrival_time"),
    )
    week_window = Window.partitionBy("city_id")
    day_window = Window.partitionBy("city_id", "day_of_week")
    total = F.sum("arrivals")
    return hourly_counts.withColumns(
        {
            "week_share": col("arrivals") / total.over(week_window),
            "day_share_so_far": total.over(day_window.orderBy("hour_of_day"))
            / total.over(day_window),
        }
    )


def peak_arrival_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per airport and day. Windows may extend past midnight."""
    time = col("arrival_time")
    counts = (
        read_table(spark, data_dir, FLIGHT)
        .groupBy("arrival_icao", "arrival_time")
        .count()
    )
    counts = counts.filter(col("arrival_icao").isNotNull() & time.isNotNull())
    # Arrivals in the first hour of a day also count towards the previous day's last windows.
    dates = array_distinct(array(time.cast("date"), (time - lit(HOUR)).cast("date")))
    offset_us = (time - col("arrival_date").cast("timestamp_ntz")).cast(
        "decimal(12,6)"
    ) * 1_000_000
    exploded = counts.withColumn("arrival_date", explode(dates)).withColumn(
        "microsecond", offset_us.cast("bigint")
    )

    # Subtracting two running totals takes one pass; a sliding frame would be re-aggregated for every row.
    day_window = Window.partitionBy("arrival_icao", "arrival_date").orderBy(
        "microsecond"
    )
    total_through_end, total_before_start = (
        F.sum("count").over(day_window.rangeBetween(Window.unboundedPreceding, end))
        for end in (HOUR // TICK - 1, -1)
    )
    window_counts = exploded.withColumn(
        "in_window", total_through_end - zeroifnull(total_before_start)
    )
    peak = F.min(struct((-col("in_window")).alias("negated"), time))
    return (
        window_counts.filter(time.cast("date") == col("arrival_date"))
        .groupBy("arrival_icao", "arrival_date")
        .agg(
            F.sum("count").alias("day_arrivals"),
            peak["arrival_time"].alias("peak_start"),
            F.max("in_window").alias("peak_arrivals"),
        )
    )


def aircraft_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft per airport and day, deduplicating codeshares, which are stored once per flight number.

    Rows with the same known origin and arrival time count as one aircraft. If the origin is unknown, each flight
    number counts separately. Rows superseded by a schedule change are excluded from the aircraft count. Rows that
    `classify_stored_flights` marks as undecided are included, and also reported in `undecided_rows`.
    """
    flights = classify_stored_flights(spark, data_dir).dropna(
        subset=["arrival_icao", "arrival_time"]
    )
    origin = when(is_airport_code("departure_icao"), col("departure_icao"))
    fallback_flight_num = when(origin.isNull(), col("flight_num"))
    counts = {
        "flight_rows": F.count("*"),
        "superseded_rows": count_if(col("standing") == "superseded"),
        "undecided_rows": count_if(col("standing") == "undecided"),
    }
    landings = flights.groupBy(
        "arrival_icao", "arrival_time", origin, fallback_flight_num
    ).agg(*(count.alias(name) for name, count in counts.items()))
    valid_rows = col("flight_rows") - col("superseded_rows")
    return landings.groupBy(
        "arrival_icao", col("arrival_time").cast("date").alias("arrival_date")
    ).agg(
        *(F.sum(name).alias(name) for name in counts),
        count_if(valid_rows > 0).alias("aircraft"),
        count_if(valid_rows > 1).alias("listed_repeatedly"),
    )


def top_origins_per_city(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each city's top `k` origin airports by flight count, with their share of its known-origin arrivals."""
    flight, airports = read_tables(spark, data_dir, FLIGHT, AIRPORTS)
    origins = count_arrivals_per_city(
        flight.filter(is_airport_code("departure_icao")),
        airports,
        departure_icao=col("departure_icao"),
    )
    totals = origins.groupBy("city_id").agg(F.sum("arrivals").alias("total"))
    top_origins = top_per_key(
        origins, ["city_id"], [desc("arrivals"), "departure_icao"], k, "origin_rank"
    )
    share = (col("arrivals") / col("total")).alias("share")
    return top_origins.join(totals, "city_id").select(
        "city_id", "origin_rank", "departure_icao", "arrivals", share
    )


def city_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly directional imbalance of flights between pairs of served cities, from -1 to 1."""
    flight, airports = read_tables(spark, data_dir, FLIGHT, AIRPORTS)
    time = col("arrival_time")
    origin = col("origin")
    destination = col("city_id")
    routes = (
        flight.filter(time.isNotNull())
        .groupBy("departure_icao", "arrival_icao", week_start(time).alias("week_start"))
        .count()
    )
    flows = (
        routes.join(airports, "arrival_icao")
        .join(airports.toDF("departure_icao", "origin"), "departure_icao")
        .filter(origin != destination)
        .groupBy(
            least(origin, destination).alias("city_a"),
            greatest(origin, destination).alias("city_b"),
            "week_start",
        )
        .agg(
            F.sum(when(origin < destination, col("count")).otherwise(0)).alias(
                "a_to_b"
            ),
            F.sum(when(origin > destination, col("count")).otherwise(0)).alias(
                "b_to_a"
            ),
        )
    )
    return flows.withColumn(
        "imbalance", (col("a_to_b") - col("b_to_a")) / (col("a_to_b") + col("b_to_a"))
    )


def unusual_arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with arrivals far from the same-weekday baseline, which may indicate events or missed loads."""
    day = col("arrival_date")
    arrivals = col("arrivals")
    baseline = col("baseline")
    city_window = Window.partitionBy("city_id").orderBy(day)
    gap_end = coalesce(date_sub(lead(day).over(city_window), 1), day)
    gap_filled = (
        count_daily_arrivals(spark, data_dir)
        .withColumn("quiet_until", gap_end)
        .select(
            "city_id",
            "arrivals",
            posexplode(sequence(day, "quiet_until")).alias(
                "days_after", "arrival_date"
            ),
        )
        .select(
            "city_id",
            day,
            when(col("days_after") == 0, arrivals).otherwise(0).alias("arrivals"),
        )
    )
    baseline_total = sum(
        lag(arrivals, 7 * weeks).over(city_window)
        for weeks in range(1, BASELINE_WEEKS + 1)
    )
    classification = (
        when(baseline < MIN_BASELINE_ARRIVALS, "thin")
        .when(arrivals >= SURGE_FACTOR * baseline, "surge")
        .when(arrivals <= SLUMP_FACTOR * baseline, "slump")
        .otherwise("usual")
    )
    return (
        gap_filled.withColumn("baseline", baseline_total / BASELINE_WEEKS)
        .filter(baseline.isNotNull())
        .withColumn("verdict", classification)
    )
