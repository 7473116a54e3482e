"""Forecast daily arrivals per city as weekday seasonality multiplied by a recent level.

The model is a table with seven rows per city. It grows with the number of cities, so training and scoring use joins.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from kerbflow.analytics.arrivals import count_daily_arrivals
from kerbflow.runtime import materialize_with_metrics
from kerbflow.sources.outputs import write_output

TEST_DAYS = 7
MIN_TRAINING_DAYS = 14
LEVEL_DAYS = 14


def load_arrival_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, date]:
    """Return materialized daily arrivals per city and their latest date (a placeholder if there are no flights)."""
    daily_arrivals, metrics = materialize_with_metrics(
        count_daily_arrivals(spark, data_dir), last_day=F.max("arrival_date")
    )
    return daily_arrivals, metrics["last_day"] or date(1970, 1, 1)


def fit_arrival_model(daily_arrivals: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate `expected` arrivals per city and `weekday`, from the city's first arrival through `cutoff_date`.

    Both factors are medians, so they are robust to outliers such as event days and missed loads. The level uses
    only the last two weeks, so it adapts when a city gains or loses an airport.
    """
    arrival_date = col("arrival_date")
    arrivals = col("arrivals")
    history = daily_arrivals.filter(arrival_date <= lit(cutoff_date))
    date_spine = (
        history.groupBy("city_id")
        .agg(F.min(arrival_date).alias("first_day"))
        .select("city_id", _explode_date_range(col("first_day"), cutoff_date))
    )
    zero_filled = date_spine.join(
        history, ["city_id", "arrival_date"], "left"
    ).withColumns({"arrivals": zeroifnull(arrivals), "weekday": weekday(arrival_date)})
    seasonality = zero_filled.groupBy("city_id", "weekday").agg(
        median(arrivals).alias("typical")
    )
    recent_ratio = when(
        arrival_date > lit(cutoff_date - timedelta(LEVEL_DAYS)),
        try_divide(arrivals, "typical"),
    )
    city_stats = (
        zero_filled.join(seasonality, ["city_id", "weekday"])
        .groupBy("city_id")
        .agg(
            median(recent_ratio).alias("level"),
            avg(arrivals).alias("baseline"),
            count("*").alias("training_days"),
        )
    )
    expected = (col("typical") * coalesce("level", lit(1.0))).alias("expected")
    return seasonality.join(city_stats, "city_id").select(
        "city_id", "weekday", expected, "baseline", "training_days"
    )


def apply_arrival_model(
    model: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return `predicted` arrivals for each city in the model and each `arrival_date` in the inclusive range."""
    daily_forecasts = model.select(
        "*", _explode_date_range(lit(start_date), end_date)
    ).filter(weekday("arrival_date") == col("weekday"))
    return daily_forecasts.withColumnRenamed("expected", "predicted").drop("weekday")


def predict_city_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual arrivals per city for the last stored week, training on the preceding weeks."""
    daily_arrivals, latest_date = load_arrival_history(spark, data_dir)
    fitted = fit_arrival_model(daily_arrivals, latest_date - timedelta(TEST_DAYS))
    model = write_output(fitted, output_dir, "city_arrival_model").filter(
        col("training_days") >= MIN_TRAINING_DAYS
    )
    predictions = apply_arrival_model(
        model, latest_date - timedelta(TEST_DAYS - 1), latest_date
    )
    with_actuals = predictions.join(daily_arrivals, ["city_id", "arrival_date"], "left")
    return with_actuals.select(
        "city_id",
        "arrival_date",
        zeroifnull("arrivals").alias("actual"),
        "baseline",
        "predicted",
    )


def _explode_date_range(start_date: Column, end_date: date) -> Column:
    return explode(sequence(start_date, lit(end_date))).alias("arrival_date")
