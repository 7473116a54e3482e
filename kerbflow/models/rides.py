"""Forecast daily ride requests per city from its demand level, weekday seasonality, weather and flight arrivals.

The model is multiplicative. A global regression estimates how deviations from a city's mean rain, temperature and
arrivals affect demand. A table with one row per city stores those means and the city's weekday effects.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    weekday,
    when,
    zeroifnull,
)

from kerbflow.analytics.arrivals import count_daily_arrivals
from kerbflow.models.arrivals import MIN_TRAINING_DAYS, TEST_DAYS
from kerbflow.models.fitting import fit_and_save
from kerbflow.operators.groups import latest_per_key
from kerbflow.runtime import materialize, materialize_with_metrics
from kerbflow.schemas import FLEET_REPORTS, WEATHER
from kerbflow.sources.inputs import read_tables
from kerbflow.sources.outputs import write_output

CITY_DAY_KEY = ["city_id", "report_date"]
WEATHER_FEATURES = ("rain", "rain_squared", "warmth")
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday")
FEATURES = (
    *(f"extra_{name}" for name in WEATHER_FEATURES),
    "extra_arrivals",
    *WEEKDAYS,
)
MAX_REQUESTS = 2**31


def build_city_days(
    reports: DataFrame, weather: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Take the latest report per city and day, drop those with invalid counts, and join weather and `arrivals`."""
    latest_reports = latest_per_key(reports.drop("rides"), CITY_DAY_KEY, ["report_id"])
    avg_rain_prob = avg(when(col("rain_prob").between(0, 1), col("rain_prob")))
    avg_temp = avg(when(col("temperature").between(-100, 100), col("temperature")))
    daily_weather = weather.groupBy(
        "city_id", col("forecast_time").cast("date").alias("report_date")
    ).agg(
        avg_rain_prob.alias("rain"),
        (avg_rain_prob * avg_rain_prob).alias("rain_squared"),
        avg_temp.alias("warmth"),
    )
    return (
        latest_reports.filter((col("vehicles") >= 0) & (col("requests") >= 0))
        .join(daily_weather, CITY_DAY_KEY, "left")
        .join(
            arrivals.withColumnRenamed("arrival_date", "report_date"),
            CITY_DAY_KEY,
            "left",
        )
        .withColumns(
            {"arrivals": zeroifnull("arrivals"), "weekday": weekday("report_date")}
        )
    )


def fit_ride_model(
    city_days: DataFrame, output_dir: str | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the global regression and the per-city statistics, and return the reloaded copies."""
    feature_means = (
        avg(name).alias(f"usual_{name}") for name in (*WEATHER_FEATURES, "arrivals")
    )
    city_stats = materialize(
        city_days.groupBy("city_id").agg(
            count("*").alias("training_days"),
            avg("requests").alias("baseline"),
            avg(log1p("requests")).alias("level"),
            *feature_means,
        )
    )
    examples = _add_features(city_days, city_stats).withColumn(
        "label", log1p("requests") - col("level")
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    estimator = LinearRegression(solver="normal", regParam=1e-6)
    global_model = fit_and_save(
        assembler, estimator, examples, [0.0], output_dir, "ride_effects_model"
    )

    # Adding 1 to the denominator shrinks weekdays with few reports towards the global weekday effect.
    shrunk_residual = F.sum(col("label") - col("prediction")) / (count("*") + 1)
    weekday_effects = (
        global_model.transform(examples)
        .groupBy("city_id", "weekday")
        .agg(shrunk_residual.alias("effect"))
    )
    city_seasonality = weekday_effects.groupBy("city_id").agg(
        map_from_entries(collect_list(struct("weekday", "effect"))).alias("own_week")
    )
    return global_model, write_output(
        city_stats.join(city_seasonality, "city_id"), output_dir, "ride_city_model"
    )


def apply_ride_model(
    global_model: PipelineModel, city_stats: DataFrame, city_days: DataFrame
) -> DataFrame:
    """Add `predicted` daily requests for the cities in `city_stats`. Missing weather defaults to the city's mean."""
    log_requests = (
        col("level") + col("prediction") + zeroifnull(col("own_week")[col("weekday")])
    )
    predicted = expm1(
        least(greatest(log_requests, lit(0.0)), lit(math.log(MAX_REQUESTS)))
    )
    return global_model.transform(_add_features(city_days, city_stats)).withColumn(
        "predicted", predicted
    )


def predict_ride_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each city's ride requests in the last reported week from weather, flights and the preceding weeks."""
    reports, weather = read_tables(spark, data_dir, FLEET_REPORTS, WEATHER)
    city_days, metrics = materialize_with_metrics(
        build_city_days(reports, weather, count_daily_arrivals(spark, data_dir)),
        last_day=F.max("report_date"),
    )
    is_test = col("report_date") > lit(
        (metrics["last_day"] or date(1970, 1, 1)) - timedelta(TEST_DAYS)
    )
    global_model, city_stats = fit_ride_model(city_days.filter(~is_test), output_dir)
    predictions = apply_ride_model(
        global_model,
        city_stats.filter(col("training_days") >= MIN_TRAINING_DAYS),
        city_days.filter(is_test),
    )
    return predictions.select(
        *CITY_DAY_KEY, "vehicles", "requests", "baseline", "predicted"
    )


def _add_features(city_days: DataFrame, city_stats: DataFrame) -> DataFrame:
    """Add each day's deviations from its city's means, and one-hot encode the weekday."""
    avg_arrivals = col("usual_arrivals")
    return city_days.join(city_stats, "city_id").withColumns(
        {
            **{
                f"extra_{name}": zeroifnull(col(name) - col(f"usual_{name}"))
                for name in WEATHER_FEATURES
            },
            "extra_arrivals": log(
                (col("arrivals") + avg_arrivals + 1) / (2 * avg_arrivals + 1)
            ),
            **{
                name: (col("weekday") == index).cast("double")
                for index, name in enumerate(WEEKDAYS)
            },
        }
    )
