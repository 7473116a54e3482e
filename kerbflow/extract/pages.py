"""Extract city facts from the infoboxes of landed web pages.

Pages are parsed in their input partitions and deduplicated afterwards, so only a few extracted fields per page
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from kerbflow.extract.markup import parse_html_pages
from kerbflow.functions.text import (
    parse_decimal,
    extract_digits,
    extract_first_year,
    to_millions,
    trim_white_space,
    remove_footnotes,
)
from kerbflow.functions.times import MINUTE
from kerbflow.operators.groups import latest_per_key
from kerbflow.operators.sequences import add_lag_lead
from kerbflow.runtime import materialize
from kerbflow.schemas import CITY_PAGES
from kerbflow.sources.inputs import read_fetches

# Defaults for pages with no country, population or year.
UNKNOWN_COUNTRY = "Not found"
UNKNOWN_POPULATION = 0
DEFAULT_YEAR = 2024

# Number of rows below the population header to search for the "City" row.
POPULATION_SEARCH_ROWS = 4

FACT_COLUMNS = (
    "country",
    "latitude",
    "longitude",
    "population_size",
    "timestamp_population",
)
PAGE_RECENCY_COLUMNS = ("fetched_at", "page_id")


def parse_fetched_pages(pages_df: DataFrame) -> DataFrame:
    """Extract the raw text fields from every successfully fetched page."""
    return parse_html_pages(
        pages_df.filter(col("html").isNotNull()).select(
            "page_id", "city_name", "fetched_at", "html"
        )
    )


def with_geography(texts_df: DataFrame) -> DataFrame:
    """Add `country`, `latitude` and `longitude`. The longitude is null if the latitude cannot be parsed."""
    country = array_join(transform("country_pieces", trim_white_space), "")
    coordinates = split("geo_text", ";")
    latitude = when(size(coordinates) == 2, parse_decimal(get(coordinates, 0)))
    return texts_df.withColumns(
        {
            "country": coalesce(country, lit(UNKNOWN_COUNTRY)),
            "latitude": latitude,
            "longitude": when(latitude.isNotNull(), parse_decimal(get(coordinates, 1))),
        }
    )


def with_population(texts_df: DataFrame, strip_footnotes: bool = False) -> DataFrame:
    """Add `inhabitants`, `population_size` (in millions) and `timestamp_population` (the reference year).

    Use the first cell after the word "Population" if it is numeric. Otherwise fall back to all digits in the
    "City" row under the population header, which includes footnote numbers unless `strip_footnotes` is set.
    Values that would overflow the population table's column become null.
    """

    def clean_cell(cell: Column) -> Column:
        return remove_footnotes(cell) if strip_footnotes else cell

    population_text = replace(
        trim_white_space(clean_cell(col("population_cell"))), lit(",")
    )
    is_numeric = population_text.rlike(r"^[0-9]+\z")

    header_position = array_position(
        transform("box_rows", lambda row: row["header"].contains("Population")), True
    )
    header = get("box_rows", col("_header_at") - 1)["header"]
    candidate_rows = when(
        col("_header_at") > 0,
        F.slice("box_rows", col("_header_at") + 1, POPULATION_SEARCH_ROWS),
    )
    city_row = get(
        F.filter(
            candidate_rows,
            lambda row: row["label"].contains("City") & row["cell"].isNotNull(),
        ),
        0,
    )
    fallback_digits = nullif(extract_digits(clean_cell(col("_city_cell"))), lit(""))

    digits = when(is_numeric, population_text).otherwise(
        coalesce(fallback_digits, lit(str(UNKNOWN_POPULATION)))
    )
    year = extract_first_year(
        when(is_numeric, col("population_row")).otherwise(header), DEFAULT_YEAR
    )
    return (
        texts_df.withColumn("_header_at", header_position.cast("int"))
        .withColumn("_city_cell", city_row["cell"])
        .withColumns(
            {"inhabitants": digits.try_cast("bigint"), "timestamp_population": year}
        )
        .withColumn("population_size", to_millions(col("inhabitants")))
        .withColumn(
            "inhabitants", when(col("population_size").isNotNull(), col("inhabitants"))
        )
        .drop("_header_at", "_city_cell")
    )


def extract_page_facts(pages_df: DataFrame, strip_footnotes: bool = False) -> DataFrame:
    """Return one row of facts per fetched page, without deduplicating. Supports streaming DataFrames."""
    facts_df = with_population(
        with_geography(parse_fetched_pages(pages_df)), strip_footnotes
    )
    return facts_df.select("city_name", "page_id", "fetched_at", *FACT_COLUMNS)


def get_latest_facts(pages_df: DataFrame, strip_footnotes: bool = False) -> DataFrame:
    """Return the facts from the latest fetched page for each city name. Supports streaming DataFrames."""
    return latest_per_key(
        extract_page_facts(pages_df, strip_footnotes),
        ["city_name"],
        PAGE_RECENCY_COLUMNS,
    )


def infobox_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header, label and value of every infobox row on every page."""
    infoboxes_df = _deduplicate_pages(_read_page_texts(spark, data_dir), "box_rows")
    exploded_df = infoboxes_df.select(
        "page_id", "city_name", posexplode("box_rows").alias("position", "row")
    )
    return exploded_df.select("page_id", "position", "city_name", "row.*")


def city_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the country and the coordinates from every page."""
    return _deduplicate_pages(
        with_geography(_read_page_texts(spark, data_dir)),
        "country",
        "latitude",
        "longitude",
    )


def city_population(
    spark: SparkSession, data_dir: str, strip_footnotes: bool = False
) -> DataFrame:
    """Extract the population figure and its year from every page."""
    population_df = with_population(_read_page_texts(spark, data_dir), strip_footnotes)
    return _deduplicate_pages(
        population_df, "inhabitants", "population_size", "timestamp_population"
    )


def population_footnote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages whose parsed population is corrupted by footnote markers, with the cleaned value."""
    cleaned_df = with_population(
        _read_page_texts(spark, data_dir), strip_footnotes=True
    )
    comparison_df = with_population(
        cleaned_df.withColumnRenamed("inhabitants", "clean_inhabitants")
    )
    deduplicated_df = _deduplicate_pages(
        comparison_df, "inhabitants", "clean_inhabitants"
    )
    return deduplicated_df.filter(
        ~col("inhabitants").eqNullSafe(col("clean_inhabitants"))
    )


def city_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each city's facts, with a new version whenever they change."""
    facts_df = materialize(
        extract_page_facts(read_fetches(spark, data_dir, CITY_PAGES)).dropDuplicates(
            ["page_id"]
        )
    )
    lagged_df = add_lag_lead(
        facts_df,
        ["city_name"],
        PAGE_RECENCY_COLUMNS,
        MINUTE,
        previous={"earlier": struct(*FACT_COLUMNS)},
    )
    changes_df = materialize(
        lagged_df.filter(~struct(*FACT_COLUMNS).eqNullSafe(col("earlier"))).drop(
            "earlier"
        )
    )
    versions_df = add_lag_lead(
        changes_df,
        ["city_name"],
        PAGE_RECENCY_COLUMNS,
        MINUTE,
        following={"valid_to": col("fetched_at")},
        position="version",
    )
    return versions_df.select(
        "city_name",
        col("version").cast("int"),
        "page_id",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        *FACT_COLUMNS,
    )


def _read_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fetched_pages(read_fetches(spark, data_dir, CITY_PAGES))


def _deduplicate_pages(pages_df: DataFrame, *columns: str) -> DataFrame:
    return pages_df.select("page_id", "city_name", *columns).dropDuplicates(["page_id"])
