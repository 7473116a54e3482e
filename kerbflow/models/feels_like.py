"""Impute missing feels-like temperatures with one linear regression per city.

Least squares needs only means and covariances. Both support partial aggregation, so a city's rows never have to be
shuffled to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from kerbflow.schemas import WEATHER
from kerbflow.sources.inputs import read_table
from kerbflow.sources.outputs import write_output

MIN_TRAINING_ROWS = 10

# Temperature and wind count as collinear when their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_feels_like(weather: DataFrame) -> DataFrame:
    """Fit `feels_like = intercept + per_degree * temperature + per_wind * wind_speed` for each city.

    The coefficients are null if there are too few `training_rows` or there is no unique solution.
    """
    columns = ["temperature", "wind_speed", "feels_like"]
    temp, wind, label = (col(name).cast("double") for name in columns)
    temp_var = var_pop(temp)
    wind_var = var_pop(wind)
    temp_wind_cov = covar_pop(temp, wind)
    temp_label_cov = covar_pop(temp, label)
    wind_label_cov = covar_pop(wind, label)
    determinant = temp_var * wind_var - temp_wind_cov * temp_wind_cov
    is_solvable = (count("*") >= MIN_TRAINING_ROWS) & (
        determinant > COLLINEARITY_TOLERANCE * temp_var * wind_var
    )
    temp_coef = when(
        is_solvable,
        try_divide(
            temp_label_cov * wind_var - wind_label_cov * temp_wind_cov, determinant
        ),
    )
    wind_coef = when(
        is_solvable,
        try_divide(
            wind_label_cov * temp_var - temp_label_cov * temp_wind_cov, determinant
        ),
    )
    return (
        weather.dropna(subset=columns)
        .groupBy("city_id")
        .agg(
            count("*").alias("training_rows"),
            (avg(label) - temp_coef * avg(temp) - wind_coef * avg(wind)).alias(
                "intercept"
            ),
            temp_coef.alias("per_degree"),
            wind_coef.alias("per_wind"),
        )
    )


def fill_feels_like(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict missing `feels_like` values from temperature and wind speed, and write the per-city coefficients."""
    weather = read_table(spark, data_dir, WEATHER)
    coefficients = write_output(
        fit_feels_like(weather), output_dir, "feels_like_coefficients"
    )
    rows_to_impute = weather.filter(col("feels_like").isNull()).dropna(
        subset=["temperature", "wind_speed"]
    )
    predicted = (
        col("intercept")
        + col("per_degree") * col("temperature")
        + col("per_wind") * col("wind_speed")
    )
    return rows_to_impute.join(coefficients, "city_id", "left").select(
        "weather_id",
        "city_id",
        zeroifnull("training_rows").alias("training_rows"),
        predicted.alias("predicted"),
    )
