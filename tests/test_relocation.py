"""The relocation plan must be feasible and must follow demand."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from kerbflow.models.arrivals import load_arrival_history
from kerbflow.operators.spatial import TILE_COLUMN, radius_join
from kerbflow.plans.relocation import (
    FleetPolicy,
    estimate_demand,
    fleet_relocation_plan,
    allocate_loans,
    plan_moves,
)
from kerbflow.runtime import materialize
from kerbflow.schemas import CITY, POPULATION, WEATHER
from kerbflow.sources.inputs import read_tables
from tests.support import (
    march_time,
    make_df,
    get_query_plan,
    to_sorted_rows,
    write_inputs,
)


def test_applying_moves_reaches_target_fleet_sizes(spark, data_dir, many_partitions):
    policy = FleetPolicy()
    demand = estimate_demand(
        *read_tables(spark, data_dir, CITY, POPULATION, WEATHER),
        *load_arrival_history(spark, data_dir),
        policy,
    )
    demand = materialize(demand)
    loans = materialize(allocate_loans(demand, policy))
    home_fleet = {row.city_id: row.home_fleet for row in demand.collect()}
    loan_rows = loans.collect()
    moves = plan_moves(loans, policy).collect()
    fleet = Counter(home_fleet)
    assert moves

    for day in sorted({loan.plan_date for loan in loan_rows}):
        for move in (move for move in moves if move.plan_date == day):
            assert (
                0 < move.vehicles <= fleet[move.from_city_id]
                and move.distance_km <= policy.truck_range_km
            )
            assert (
                move.method == "rider_incentive"
                or move.truck_loads * policy.truck_capacity >= move.vehicles
            )
            fleet.update(
                {move.from_city_id: -move.vehicles, move.to_city_id: move.vehicles}
            )
        targets = Counter(home_fleet)
        for loan in (loan for loan in loan_rows if loan.plan_date == day):
            targets.update(
                {loan.lender.city_id: -loan.lent, loan.borrower.city_id: loan.lent}
            )
        assert fleet == targets and fleet.total() == sum(home_fleet.values())
        assert all(
            fleet[city_id] >= size * (1 - policy.pooled_share)
            for city_id, size in home_fleet.items()
        )


def test_vehicles_move_only_between_imbalanced_cities_in_range(spark):
    # The first three pairs straddle the equator, the date line and the pole, which are cell boundaries in every grid.
    pairs = [
        ((-0.02, 0), (0.025, 0)),
        ((10, 179.99), (10, -179.9)),
        ((89.5, 0), (89.5, 180)),
        ((40, 5), (41.34, 5)),
    ]
    out_of_range = ((20, 50), (21.36, 50))
    cities = [
        (*position, 400 * index)
        for pair in (*pairs, out_of_range)
        for index, position in enumerate(pair)
    ]
    cities += [(-30 + step, 90, 100) for step in range(3)]
    rows = [
        (n, date(2025, 3, 28), float(lat), float(lon), 200, rides)
        for n, (lat, lon, rides) in enumerate(cities)
    ]
    schema = "city_id long, plan_date date, latitude double, longitude double, home_fleet long, expected_rides long"
    moves = plan_moves(
        allocate_loans(make_df(spark, schema, rows), FleetPolicy()), FleetPolicy()
    )
    assert to_sorted_rows(moves.select("from_city_id", "to_city_id", "vehicles")) == [
        (n, n + 1, 100) for n in (0, 2, 4, 6)
    ]


def test_vehicles_move_from_rainy_city_to_city_with_arrivals(spark, tmp_path):
    def make_city(city_id, name, latitude):
        return city_id, name, None, Decimal(latitude), Decimal("10")

    arrival_times = [
        march_time("01 10:00") + timedelta(day) for day in range(27) for _ in range(30)
    ]
    data_dir = write_inputs(
        tmp_path,
        city=[
            make_city(1, "Rainy", "50"),
            make_city(2, "Busy", "50.01"),
            make_city(3, "Busy", "50.01"),
            make_city(4, "Far", "20"),
        ],
        airports=[("AAAA", 3)],
        flight=[
            (n, None, None, time, "AAAA", None) for n, time in enumerate(arrival_times)
        ],
        population=[(1, 1, Decimal("0.20"), 2024)],
        weather=[(1, 1, march_time("28 12:00"), None, None, None, None, 1.0)],
    )
    plan = fleet_relocation_plan(spark, data_dir, FleetPolicy(days_ahead=1))
    assert to_sorted_rows(
        plan.select(
            "plan_date",
            "from_city_id",
            "to_city_id",
            "vehicles",
            "method",
            "truck_loads",
        )
    ) == [(date(2025, 3, 28), 1, 2, 100, "truck", 3)]


def test_city_pairs_without_loans_are_not_emitted_or_shuffled(spark, no_broadcast):
    # Of 60 neighbouring cities, only the first has spare vehicles and only the last needs them, on the first day.
    first_day = date(2025, 3, 28)
    second_day = date(2025, 3, 29)
    rows = [
        (n, first_day, 50 + n / 100, 10.0, 20 * (n == 0), 9000 * (n == 59))
        for n in range(60)
    ]
    rows += [
        (n, second_day, 50 + n / 100, 10.0, 20 * (n == 0), 9000 * (n == 0))
        for n in range(60)
    ]
    schema = "city_id long, plan_date date, latitude double, longitude double, home_fleet long, expected_rides long"
    loans = allocate_loans(make_df(spark, schema, rows), FleetPolicy())
    assert to_sorted_rows(loans.select("plan_date", "lent")) == [
        (first_day, 10),
        (second_day, 0),
    ]
    moves = plan_moves(loans, FleetPolicy()).select(
        "plan_date", "from_city_id", "to_city_id", "vehicles"
    )
    assert to_sorted_rows(moves) == [(first_day, 0, 59, 10), (second_day, 59, 0, 10)]
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", get_query_plan(loans))
    assert shuffle_inputs and all(
        "by_day" in columns for columns in shuffle_inputs if "distance_km" in columns
    )


def test_tiled_radius_join_splits_dense_areas_and_preserves_pairs(spark, monkeypatch):
    monkeypatch.setattr("kerbflow.operators.spatial.TILE_PAIRS", 200)
    rows = [
        (n, (None, 1, 2)[n % 3], 50 + n % 10 / 5, 10 + n // 10 / 5)
        for n in (*range(100), 7)
    ]
    positions = make_df(
        spark, "id long, day int, latitude double, longitude double", rows
    )
    join_args = (
        positions.withColumnRenamed("id", "probe"),
        positions.withColumnRenamed("id", "point"),
        100.0,
        ["day"],
    )
    tiled_rows = to_sorted_rows(
        radius_join(*join_args, tiled=True).select(
            "probe", "point", "distance_km", f"{TILE_COLUMN}.*"
        )
    )
    assert [row[:3] for row in tiled_rows] == to_sorted_rows(
        radius_join(*join_args).select("probe", "point", "distance_km")
    )
    point_tiles = {(row[1], row[3:]) for row in tiled_rows}
    assert (
        len(point_tiles) == len(dict(point_tiles))
        and max(Counter(dict(point_tiles).values()).values()) < 20
    )
