"""Models trained on forecast revisions to predict the final forecast from an early one."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log

from kerbflow.analytics.weather import with_final_forecast
from kerbflow.extract.forecasts import flatten_forecasts
from kerbflow.functions.times import DAY, days_between
from kerbflow.functions.weather import is_rain_likely
from kerbflow.models.fitting import fit_and_save, positive_probability
from kerbflow.runtime import materialize, materialize_with_metrics

BLOCK_KEY = ("response_id", "position", "city_id", "forecast_time")

# Maximum lead time for a forecast to count as final.
FINAL_LEAD_TIME = DAY


def build_revision_examples(blocks: DataFrame, value_column: str) -> DataFrame:
    """Return the early forecasts of `value_column` that have a `final` forecast, with their `lead_days`.

    Blocks on or after the latest fetch date are flagged `is_test` and must be excluded from training.
    """
    blocks, metrics = materialize_with_metrics(
        blocks, last_fetch=F.max(col("fetched_at").cast("date"))
    )
    forecast_time = col("forecast_time")
    fetched_at = col("fetched_at")
    early_forecasts = with_final_forecast(blocks, value_column).filter(
        (forecast_time - col("final.fetched_at") <= lit(FINAL_LEAD_TIME))
        & (forecast_time - fetched_at > lit(FINAL_LEAD_TIME))
    )
    derived_columns = {
        "final": col("final")[value_column],
        "lead_days": days_between(fetched_at, forecast_time),
        "is_test": forecast_time.cast("date") >= lit(metrics["last_fetch"]),
    }
    return materialize(early_forecasts.withColumns(derived_columns))


def correct_temperature_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the bias of early temperature forecasts on lead time, and correct the held-out forecasts."""
    examples = build_revision_examples(
        _read_forecast_values(spark, data_dir, "temperature"), "temperature"
    )
    model = fit_and_save(
        VectorAssembler(inputCols=["lead_days"], outputCol="features"),
        LinearRegression(fitIntercept=False, solver="normal", regParam=1e-6),
        examples.filter(~col("is_test")).withColumn(
            "label", col("final") - col("temperature")
        ),
        [0.0],
        output_dir,
        "temperature_bias_model",
    )
    return model.transform(examples.filter("is_test")).select(
        *BLOCK_KEY,
        "temperature",
        col("final").alias("final_temperature"),
        (col("temperature") + col("prediction")).alias("predicted"),
    )


def predict_wet_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict from an early forecast the probability that a block's final forecast shows rain as likely.

    The forecast rain probability carries less weight at longer lead times, and more when adjacent blocks agree.
    """
    rain_prob = col("rain_prob")
    lead_days = col("lead_days")
    rolling_window = (
        Window.partitionBy("response_id").orderBy("position").rangeBetween(-1, 1)
    )
    blocks = _read_forecast_values(spark, data_dir, "rain_prob").withColumn(
        "rain_around", avg(rain_prob).over(rolling_window)
    )
    examples = build_revision_examples(blocks, "rain_prob").withColumns(
        {
            "is_wet": is_rain_likely("final"),
            "log_lead": log(lead_days),
            "rain_by_lead": rain_prob * log(lead_days),
        }
    )
    model = fit_and_save(
        VectorAssembler(
            inputCols=["rain_prob", "rain_around", "log_lead", "rain_by_lead"],
            outputCol="features",
        ),
        LogisticRegression(regParam=1e-3, tol=1e-4),
        examples.filter(~col("is_test")).withColumn("label", col("is_wet")),
        [0.0, 1.0],
        output_dir,
        "wet_block_model",
    )
    return model.transform(examples.filter("is_test")).select(
        *BLOCK_KEY, "rain_prob", "is_wet", positive_probability()
    )


def _read_forecast_values(
    spark: SparkSession, data_dir: str, value_column: str
) -> DataFrame:
    return (
        flatten_forecasts(spark, data_dir)
        .select(*BLOCK_KEY, "fetched_at", value_column)
        .filter(col(value_column).isNotNull())
    )
