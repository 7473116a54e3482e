"""Yearly city population and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from kerbflow.operators.groups import latest_per_key
from kerbflow.schemas import POPULATION
from kerbflow.sources.inputs import read_table


def filter_valid_population(population: DataFrame) -> DataFrame:
    """Return rows with a city, a `year` and a positive population size. A size of 0 indicates a missing value."""
    records = population.withColumnRenamed("timestamp_population", "year").dropna(
        subset=["city_id", "year"]
    )
    return records.filter(col("population_size") > 0)


def get_yearly_population(population: DataFrame) -> DataFrame:
    """Return the last stored record per city and year, which bounds a city's row count by the number of years."""
    return latest_per_key(
        filter_valid_population(population), ["city_id", "year"], ["population_id"]
    ).drop("population_id")


def get_latest_population(population: DataFrame) -> DataFrame:
    """Return each city's population record for its latest year."""
    return latest_per_key(
        filter_valid_population(population), ["city_id"], ["year", "population_id"]
    ).drop("population_id")


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's annualized growth factor between consecutive recorded years."""
    city_window = Window.partitionBy("city_id").orderBy("year")
    year_pairs = get_yearly_population(read_table(spark, data_dir, POPULATION)).select(
        "city_id",
        col("year").alias("to_year"),
        lag("year").over(city_window).alias("from_year"),
        lag("population_size").over(city_window).alias("from_size"),
        col("population_size").alias("to_size"),
    )
    ratio = col("to_size").cast("double") / col("from_size").cast("double")
    years = col("to_year").cast("bigint") - col("from_year")
    return year_pairs.filter(col("from_year").isNotNull()).withColumn(
        "yearly_factor", F.pow(ratio, 1.0 / years)
    )
