"""Predict which listed arrivals will be cancelled."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring_index, zeroifnull

from kerbflow.analytics.flight_weather import with_nearest_forecast
from kerbflow.extract.arrivals import (
    CANCELLED,
    DAILY_FLIGHT_KEY,
    EXPECTED,
    latest_listings,
)
from kerbflow.extract.forecasts import extract_forecast_blocks
from kerbflow.extract.responses import ARRIVALS, FORECASTS, read_landed_responses
from kerbflow.models.fitting import fit_and_save, positive_probability
from kerbflow.operators.groups import latest_per_key
from kerbflow.runtime import materialize_with_metrics
from kerbflow.schemas import AIRPORTS, RECENCY_COLUMNS, WEATHER
from kerbflow.sources.inputs import read_table

FEATURES = ("airline", "wind_speed", "rain_prob", "no_forecast")

# Feature hashing keeps the model size independent of the number of airlines and handles unseen ones.
HASHED_FEATURES = 1 << 13


def build_cancellation_examples(
    flights: DataFrame, blocks: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return cancelled and expected flights with their airline and the latest forecast for their arrival time.

    A missing airline falls back to the carrier code in the flight number.
    """
    labelled_flights = flights.filter(
        col("flight_status").isin(CANCELLED, EXPECTED)
    ).join(airports, "arrival_icao", "left")
    weather_features = blocks.select(
        *WEATHER.natural_key, *RECENCY_COLUMNS, "wind_speed", "rain_prob"
    )
    latest_forecasts = latest_per_key(
        weather_features, WEATHER.natural_key, RECENCY_COLUMNS
    ).drop(*RECENCY_COLUMNS)
    return with_nearest_forecast(labelled_flights, latest_forecasts).select(
        *DAILY_FLIGHT_KEY,
        (col("flight_status") == CANCELLED).alias("is_cancelled"),
        coalesce("airline", substring_index("flight_num", " ", 1)).alias("airline"),
        zeroifnull("wind_speed").alias("wind_speed"),
        zeroifnull("rain_prob").alias("rain_prob"),
        col("wind_speed").isNull().cast("double").alias("no_forecast"),
    )


def predict_cancellations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a cancellation classifier on airline and forecast features, and score the held-out last day."""
    examples = build_cancellation_examples(
        latest_listings(
            read_landed_responses(spark, data_dir, ARRIVALS), "flight_status", "airline"
        ),
        extract_forecast_blocks(read_landed_responses(spark, data_dir, FORECASTS)),
        read_table(spark, data_dir, AIRPORTS),
    )
    examples, metrics = materialize_with_metrics(
        examples, last_day=F.max("arrival_date"), size=count("*")
    )
    is_test = col("arrival_date") == lit(metrics["last_day"])
    model = fit_and_save(
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        # This L2 penalty is a standard normal prior on each weight: airlines with few flights shrink towards the mean.
        LogisticRegression(
            regParam=1 / max(metrics["size"], 1), standardization=False, tol=1e-4
        ),
        examples.filter(~is_test).withColumn("label", col("is_cancelled")),
        [0.0, 1.0],
        output_dir,
        "cancellation_model",
    )
    return model.transform(examples.filter(is_test)).select(
        *DAILY_FLIGHT_KEY, "is_cancelled", positive_probability()
    )
