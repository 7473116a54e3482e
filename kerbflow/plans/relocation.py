"""Fleet relocation planning based on predicted flight arrivals and weather.

Each city has a home fleet proportional to its population, and lends part of it to cities within truck range that
expect more rides per vehicle. Each day's moves are the difference between its loans and the previous day's. The
total fleet size is conserved, and no vehicle is ever more than one trip from its home city.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from kerbflow.analytics.population import get_latest_population
from kerbflow.functions.geo import has_valid_position
from kerbflow.functions.times import is_on_or_after_day
from kerbflow.models.arrivals import (
    apply_arrival_model,
    load_arrival_history,
    fit_arrival_model,
)
from kerbflow.operators.groups import add_group_aggregates
from kerbflow.operators.spatial import TILE_COLUMN, radius_join
from kerbflow.runtime import materialize, materialize_as_parquet
from kerbflow.schemas import CITY, POPULATION, WEATHER
from kerbflow.sources.inputs import read_tables


@dataclass(frozen=True)
class FleetPolicy:
    """Fleet planning assumptions. Override the defaults with your own figures."""

    days_ahead: int = 3
    vehicles_per_million: int = 1_000
    smallest_fleet: int = 20
    pooled_share: float = 0.5
    lot_size: int = 10
    daily_rides_per_million: int = 3_000
    rides_per_flight: int = 12
    assumed_rain_prob: float = 0.25
    truck_range_km: float = 150.0
    truck_capacity: int = 40
    riding_range_km: float = 15.0
    most_rider_moves: int = 20


def fleet_relocation_plan(
    spark: SparkSession, data_dir: str, policy: FleetPolicy = FleetPolicy()
) -> DataFrame:
    """Plan truck moves and rider incentives for the days after the last stored arrival, one row per move."""
    city, population, weather = read_tables(spark, data_dir, CITY, POPULATION, WEATHER)
    arrival_history, last_day = load_arrival_history(spark, data_dir)
    demand = estimate_demand(
        city, population, weather, arrival_history, last_day, policy
    )
    return plan_moves(allocate_loans(materialize(demand), policy), policy)


def estimate_demand(
    city: DataFrame,
    population: DataFrame,
    weather: DataFrame,
    arrival_history: DataFrame,
    last_day: date,
    policy: FleetPolicy,
) -> DataFrame:
    """Estimate `home_fleet` and `expected_rides` for each geocoded city and `plan_date` after `last_day`.

    Cities are deduplicated by name and share one fleet under the lowest ID that has valid coordinates.
    """
    cities_with_canonical_id = add_group_aggregates(
        city, ["city_name"], place=F.min(when(has_valid_position(), col("city_id")))
    )
    resolved_cities = materialize_as_parquet(
        cities_with_canonical_id.filter(col("place").isNotNull())
    )

    def map_to_canonical_id(df: DataFrame) -> DataFrame:
        return (
            df.join(resolved_cities.select("city_id", "place"), "city_id")
            .drop("city_id")
            .withColumnRenamed("place", "city_id")
        )

    start_date = last_day + timedelta(1)
    end_date = last_day + timedelta(policy.days_ahead)
    arrivals = (
        map_to_canonical_id(
            apply_arrival_model(
                fit_arrival_model(arrival_history, last_day), start_date, end_date
            )
        )
        .groupBy("city_id", col("arrival_date").alias("plan_date"))
        .agg(F.sum("predicted").alias("flights"))
    )
    rain = (
        map_to_canonical_id(
            weather.filter(is_on_or_after_day(col("forecast_time"), start_date))
        )
        .groupBy("city_id", col("forecast_time").cast("date").alias("plan_date"))
        .agg(avg("rain_prob").alias("rain_prob"))
    )
    population_millions = zeroifnull(col("population_size").cast("double"))
    dry_prob = greatest(
        1 - coalesce("rain_prob", lit(policy.assumed_rain_prob)), lit(0.0)
    )
    base_rides = (
        population_millions * policy.daily_rides_per_million
        + zeroifnull("flights") * policy.rides_per_flight
    )
    home_fleet = greatest(
        F.round(population_millions * policy.vehicles_per_million).cast("bigint"),
        lit(policy.smallest_fleet),
    )
    return (
        resolved_cities.filter(col("city_id") == col("place"))
        .join(get_latest_population(map_to_canonical_id(population)), "city_id", "left")
        .withColumn("plan_date", explode(sequence(lit(start_date), lit(end_date))))
        .join(arrivals, ["city_id", "plan_date"], "left")
        .join(rain, ["city_id", "plan_date"], "left")
        .withColumns(
            {
                "home_fleet": home_fleet,
                "expected_rides": F.round(dry_prob * base_rides).cast("bigint"),
            }
        )
        .select(
            "city_id",
            "plan_date",
            "latitude",
            "longitude",
            "home_fleet",
            "expected_rides",
        )
    )


def allocate_loans(demand: DataFrame, policy: FleetPolicy) -> DataFrame:
    """Return the distance and vehicles `lent` per day for `lender` and `borrower` pairs within truck range.

    When all cities are in range of each other, pooled vehicles are allocated in proportion to expected rides.
    Otherwise each loan is normalized by the larger of the pair's neighbourhood demand totals, so no city lends more
    than its pool and cities with equal supply-to-demand ratios exchange nothing. Loans are made in whole lots, since
    a single vehicle is not worth a trip. Rounding applies to the lender's cumulative total, ordered by distance.

    A pair with a loan on any day gets a row for every day. The result size is therefore bounded by the number of
    lots, and the far more numerous in-range pairs without a loan are never shuffled.
    """
    pooled_lots = floor(
        col("home_fleet") * policy.pooled_share / policy.lot_size
    ).alias("pooled")
    city_struct = struct(
        "city_id",
        "expected_rides",
        pooled_lots,
        (col("expected_rides") + 1).alias("claim"),
    )

    def find_city_pairs(cities: DataFrame, *extra_columns: str) -> DataFrame:
        def select_join_side(role: str) -> DataFrame:
            aliased_columns = (
                col(name).alias(f"{name}_{role}") for name in extra_columns
            )
            return cities.select(
                "plan_date",
                "latitude",
                "longitude",
                city_struct.alias(role),
                *aliased_columns,
            )

        pairs = radius_join(
            select_join_side("borrower"),
            select_join_side("lender"),
            policy.truck_range_km,
            ["plan_date"],
            tiled=True,
        )
        return pairs.withColumns(
            {f"{role}_id": col(role)["city_id"] for role in ("lender", "borrower")}
        )

    def build_city_lookup(role: str) -> DataFrame:
        return demand.select(
            "plan_date", col("city_id").alias(f"{role}_id"), city_struct.alias(role)
        ).distinct()

    neighbourhood_demand = (
        find_city_pairs(demand)
        .groupBy(TILE_COLUMN, "plan_date", col("lender_id").alias("city_id"))
        .agg(F.sum("borrower.claim").alias("around"))
    )
    pairs = find_city_pairs(
        materialize(
            demand.join(
                neighbourhood_demand.drop(TILE_COLUMN), ["plan_date", "city_id"]
            )
        ),
        "around",
    )

    imbalance = col("lender.pooled") * col("borrower.claim") - col(
        "borrower.pooled"
    ) * col("lender.claim")
    lots = imbalance / greatest("around_lender", "around_borrower")
    lender_window = Window.partitionBy("lender_id", "plan_date", TILE_COLUMN).orderBy(
        "distance_km", "borrower_id"
    )
    vehicles_lent = (
        col("so_far") - lag("so_far", default=0).over(lender_window)
    ) * policy.lot_size
    loans = (
        pairs.filter((col("lender_id") != col("borrower_id")) & (imbalance > 0))
        .withColumn("so_far", floor(F.sum(lots).over(lender_window) + 0.5))
        .withColumn("lent", vehicles_lent)
        .filter(col("lent") != 0)
        .groupBy("lender_id", "borrower_id", "distance_km", TILE_COLUMN)
        .agg(
            map_from_entries(collect_list(struct("plan_date", "lent"))).alias("by_day")
        )
    )
    daily_vehicles_lent = zeroifnull(try_element_at("by_day", "plan_date")).alias(
        "lent"
    )
    return (
        loans.join(build_city_lookup("lender"), "lender_id")
        .join(build_city_lookup("borrower"), ["plan_date", "borrower_id"])
        .select("plan_date", "lender", "borrower", "distance_km", daily_vehicles_lent)
    )


def plan_moves(loans: DataFrame, policy: FleetPolicy) -> DataFrame:
    """Return one move for each city pair and day on which their net loan balance changes."""
    lender = col("lender")
    borrower = col("borrower")
    balances = loans.groupBy(
        "plan_date",
        least(lender, borrower).alias("first"),
        greatest(lender, borrower).alias("second"),
    ).agg(
        F.sum(when(lender < borrower, col("lent")).otherwise(-col("lent"))).alias(
            "balance"
        ),
        F.min("distance_km").alias("distance_km"),
    )
    pair_window = Window.partitionBy("first.city_id", "second.city_id").orderBy(
        "plan_date"
    )
    changes = balances.withColumn(
        "change", col("balance") - lag("balance", default=0).over(pair_window)
    )
    origin = when(col("change") > 0, col("first")).otherwise(col("second"))
    destination = when(col("change") > 0, col("second")).otherwise(col("first"))
    moves = changes.filter(col("change") != 0).select(
        "plan_date",
        origin["city_id"].alias("from_city_id"),
        destination["city_id"].alias("to_city_id"),
        F.abs("change").alias("vehicles"),
        "distance_km",
        origin["expected_rides"].alias("from_expected_rides"),
        destination["expected_rides"].alias("to_expected_rides"),
    )
    is_rideable = (col("distance_km") <= policy.riding_range_km) & (
        col("vehicles") <= policy.most_rider_moves
    )
    return moves.withColumns(
        {
            "method": when(is_rideable, "rider_incentive").otherwise("truck"),
            "truck_loads": when(is_rideable, 0).otherwise(
                ceil(col("vehicles") / policy.truck_capacity)
            ),
        }
    )
