"""Table definitions: columns, keys, constraints and partitioning. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col

# Ordering columns for feed items with the same key. Greater values are newer.
RECENCY_COLUMNS = ("fetched_at", "response_id", "position")

# Merge targets track each row's source feed item so that late-arriving files cannot overwrite newer data.
SOURCE_COLUMN = "source"
SOURCE_TYPE = "struct<fetched_at:timestamp_ntz,response_id:bigint,position:int>"


@dataclass(frozen=True)
class DailyPartitioning:
    """Partitioning by the date of a timestamp column."""

    column: str
    name: str
    data_type = "date"

    def value(self) -> Column:
        return col(self.column).cast("date")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The foreign key column has the same name as the primary key of `parent`.

    Within each partition defined by `layout`, files are range-partitioned by the `clustering` columns.
    """

    name: str
    columns: Mapping[str, str]
    primary_key: str | None = None
    generated_ids: bool = False
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parent: Table | None = None
    layout: DailyPartitioning | None = None
    clustering: tuple[str, ...] = ()
    tracks_source: bool = False

    @property
    def folder(self) -> str:
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def stored_columns(self) -> Mapping[str, str]:
        return (
            {**self.columns, SOURCE_COLUMN: SOURCE_TYPE}
            if self.tracks_source
            else self.columns
        )

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns that a merge overwrites."""
        return [
            name
            for name in self.columns
            if name != self.primary_key and name not in self.natural_key
        ]


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


CITY = Table(
    "city",
    {
        "city_id": "bigint",
        "city_name": "string",
        "country": "string",
        "latitude": "decimal(9,6)",
        "longitude": "decimal(9,6)",
    },
    primary_key="city_id",
    generated_ids=True,
    natural_key=("city_name",),
    required=("city_name",),
    max_lengths={"city_name": 100, "country": 100},
)

# population_size is in millions and timestamp_population is a year.
POPULATION = Table(
    "population",
    {
        "population_id": "bigint",
        "city_id": "bigint",
        "population_size": "decimal(10,2)",
        "timestamp_population": "int",
    },
    primary_key="population_id",
    generated_ids=True,
    natural_key=("city_id", "timestamp_population"),
    parent=CITY,
)

AIRPORTS = Table(
    "airports",
    {"arrival_icao": "string", "city_id": "bigint"},
    primary_key="arrival_icao",
    max_lengths={"arrival_icao": 4},
    parent=CITY,
)

# forecast_time is in UTC; measurements use metric units.
WEATHER = Table(
    "weather",
    {
        "weather_id": "bigint",
        "city_id": "bigint",
        "forecast_time": "timestamp_ntz",
        "outlook": "string",
        "temperature": "float",
        "feels_like": "float",
        "wind_speed": "float",
        "rain_prob": "float",
    },
    primary_key="weather_id",
    generated_ids=True,
    natural_key=("city_id", "forecast_time"),
    max_lengths={"outlook": 255},
    parent=CITY,
    layout=DailyPartitioning("forecast_time", "forecast_date"),
    clustering=("city_id", "forecast_time"),
    tracks_source=True,
)

# arrival_time is the scheduled arrival in local time.
FLIGHT = Table(
    "flight",
    {
        "flight_id": "bigint",
        "flight_num": "string",
        "departure_icao": "string",
        "arrival_time": "timestamp_ntz",
        "arrival_icao": "string",
        "city_name": "string",
    },
    primary_key="flight_id",
    generated_ids=True,
    natural_key=("flight_num", "arrival_time", "arrival_icao"),
    max_lengths={
        "flight_num": 25,
        "departure_icao": 4,
        "arrival_icao": 4,
        "city_name": 100,
    },
    parent=AIRPORTS,
    layout=DailyPartitioning("arrival_time", "arrival_date"),
    clustering=("arrival_icao", "arrival_time"),
    tracks_source=True,
)

# In dependency order: parent tables before child tables.
STORED_TABLES = (CITY, POPULATION, AIRPORTS, WEATHER, FLIGHT)

# Duplicate unnumbered flights deleted by a repair. Tracking their sources stops later loads from reinserting them.
REMOVED_FLIGHTS = Table(
    "removed_flights",
    {**FLIGHT.columns, "kept_flight_id": "bigint"},
    natural_key=("flight_id",),
    tracks_source=True,
)

# Placeholder for departure_icao when the feed provides no origin.
UNKNOWN_ORIGIN = "N/D"


def _define_response_table(name: str, key: str, key_type: str) -> Table:
    return Table(
        name,
        {
            "response_id": "bigint",
            key: key_type,
            "fetched_at": "timestamp_ntz",
            "status": "int",
            "body": "string",
        },
        primary_key="response_id",
    )


# Raw landed responses. Rows with the same id are duplicates of one fetch.
FORECAST_RESPONSES = _define_response_table("forecast_responses", "city_id", "bigint")
AIRPORT_RESPONSES = _define_response_table("airport_responses", "city_id", "bigint")
ARRIVAL_RESPONSES = _define_response_table(
    "arrival_responses", "arrival_icao", "string"
)
CITY_PAGES = Table(
    "city_pages",
    {
        "page_id": "bigint",
        "city_name": "string",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    primary_key="page_id",
)

CITY_LIST = Table("city_list", {"city_name": "string"})
CITY_REMOVALS = Table(
    "city_removals", {"city_id": "bigint", "requested_at": "timestamp_ntz"}
)
AIRPORT_CATALOGUE = Table(
    "airport_catalogue",
    {
        "icao": "string",
        "airport_name": "string",
        "latitude": "double",
        "longitude": "double",
        "time_zone": "string",
    },
)

# The fleet operator's daily counts. For each city and day, the report with the highest id takes precedence.
FLEET_REPORTS = Table(
    "fleet_reports",
    {
        "report_id": "bigint",
        "city_id": "bigint",
        "report_date": "date",
        "vehicles": "int",
        "requests": "int",
        "rides": "int",
    },
    primary_key="report_id",
)

INPUT_TABLES = (
    *STORED_TABLES,
    CITY_PAGES,
    FORECAST_RESPONSES,
    AIRPORT_RESPONSES,
    ARRIVAL_RESPONSES,
    CITY_LIST,
    CITY_REMOVALS,
    AIRPORT_CATALOGUE,
    FLEET_REPORTS,
)
