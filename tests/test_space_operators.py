"""Test spatial joins and clustering against brute force, covering a hotspot, duplicates, a pole and the date line."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kerbflow.analytics.demand import find_best_target_cities
from kerbflow.analytics.geography import top_airports_per_city
from kerbflow.definitions import load_sql_definition
from kerbflow.operators.density import cluster_by_density
from kerbflow.operators.spatial import (
    summarize_within_radius,
    nearest_neighbour_join,
    nearest_few,
    radius_join,
)
from tests.support import (
    assert_same_rows,
    pairwise_distances_km,
    make_df,
    to_sorted_rows,
    run_sql,
    write_inputs,
)


def generate_positions(seed: int, count: int) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    samplers = [
        lambda: (48.1, 11.5),
        lambda: (rng.gauss(48.1, 0.002), rng.gauss(11.5, 0.002)),
        lambda: (rng.gauss(48.1, 0.3), rng.gauss(11.5, 0.5)),
        lambda: (rng.gauss(0, 0.5), (rng.gauss(0, 0.5) + 360) % 360 - 180),
        lambda: (90 - abs(rng.gauss(0, 0.6)), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def make_positions_df(spark, id_column: str, positions: list[tuple]):
    return make_df(
        spark,
        f"{id_column} bigint, latitude double, longitude double",
        [(n, *position) for n, position in enumerate(positions)],
    )


PROBES = generate_positions(1, 300)
POINTS = generate_positions(2, 900)


def test_radius_join_matches_across_date_line_and_poles(spark):
    probes = make_positions_df(
        spark, "probe", [(0.0, 0.0), (0.0, 179.9), (89.9, 0.0), (80.0, 0.0)]
    )
    points = make_positions_df(
        spark,
        "point",
        [(0.0, 0.44), (0.0, -179.9), (89.9, 180.0), (80.0, 2.0), (0.0, 0.46)],
    )
    result = radius_join(probes, points, 50).select(
        "probe", "point", F.round("distance_km", 2)
    )
    assert to_sorted_rows(result) == [
        (0, 0, 48.93),
        (1, 1, 22.24),
        (2, 2, 22.24),
        (3, 3, 38.62),
    ]


@pytest.mark.parametrize("radius", [0.2, 50, 15_000])
def test_radius_join(spark, radius):
    distances = pairwise_distances_km(PROBES[:60], POINTS)
    result = radius_join(
        make_positions_df(spark, "probe", PROBES[:60]),
        make_positions_df(spark, "point", POINTS),
        radius,
    )
    expected = [
        (int(a), int(b), float(distances[a, b]))
        for a, b in np.argwhere(distances <= radius)
    ]
    assert_same_rows(result.select("probe", "point", "distance_km"), expected, 1e-6)


def test_radius_summary_counts_exactly_without_enumerating_all_pairs(spark):
    points = make_positions_df(spark, "point", POINTS).select(
        "latitude", "longitude", lit(1).alias("size")
    )
    summary = summarize_within_radius(
        make_positions_df(spark, "probe", PROBES), points, 30, {"size": F.sum}
    )
    counts = (pairwise_distances_km(PROBES, POINTS) <= 30).sum(axis=1)
    assert_same_rows(
        summary.groupBy("probe").sum("size"),
        [(n, int(count)) for n, count in enumerate(counts) if count],
    )
    assert summary.count() < counts.sum() / 4


@pytest.mark.parametrize(
    "points", [POINTS, POINTS[:3], [(-48.1, -168.5)]], ids=["many", "few", "antipode"]
)
def test_nearest_neighbour_join(spark, points):
    distances = pairwise_distances_km(PROBES, points)
    result = nearest_neighbour_join(
        make_positions_df(spark, "probe", PROBES),
        make_positions_df(spark, "point", points),
    )
    expected = [
        (n, int(row.argmin()), float(row.min())) for n, row in enumerate(distances)
    ]
    assert_same_rows(result.select("probe", "point", "distance_km"), expected, 1e-6)


def test_density_clusters(spark):
    chain = [(-30.0, 0.25 * step) for step in range(60)]
    positions = POINTS + chain
    adjacency = pairwise_distances_km(positions, positions) <= 30
    is_core = adjacency.sum(axis=1) >= 3
    labels = np.where(is_core, np.arange(len(positions)), np.inf)
    while (
        labels
        != (
            propagated_labels := np.where(adjacency & is_core, labels, np.inf).min(
                axis=1
            )
        )
    ).any():
        labels = propagated_labels
    expected = [
        (
            n,
            int(adjacency[n].sum()),
            *(
                ("core" if is_core[n] else "border", int(label))
                if label < np.inf
                else ("remote", None)
            ),
        )
        for n, label in enumerate(labels)
    ]
    assert {row[2] for row in expected} == {"core", "border", "remote"}
    assert_same_rows(
        cluster_by_density(
            make_positions_df(spark, "place", positions), "place", 30, 3
        ),
        expected,
    )


def test_best_targets_exclude_same_name_cities_in_dense_area(spark):
    rng = random.Random(3)
    day = date(2025, 3, 28)
    names = [
        rng.choice(["Aldo", "Aldo", "Aldo", f"Town {n}"]) for n in range(len(POINTS))
    ]
    dry_arrivals = [rng.randrange(40 if name == "Aldo" else 25) for name in names]
    schema = "city_id bigint, plan_date date, city_name string, latitude double, longitude double, dry_arrivals bigint"
    result = find_best_target_cities(
        make_df(
            spark,
            schema,
            [
                (n, day, names[n], *POINTS[n], dry_arrivals[n])
                for n in range(len(POINTS))
            ],
        ),
        100,
    )
    expected = []
    for n, distances in enumerate(pairwise_distances_km(POINTS, POINTS)):
        candidates = [
            (-dry_arrivals[m], int(m))
            for m in np.flatnonzero(distances <= 100)
            if names[m] != names[n] and dry_arrivals[m] > dry_arrivals[n]
        ]
        if candidates:
            target = min(candidates)[1]
            expected.append(
                (
                    n,
                    day,
                    dry_arrivals[n],
                    target,
                    dry_arrivals[target],
                    float(distances[target]),
                )
            )
    assert_same_rows(result, expected, 1e-6)


def test_top_airports_match_brute_force_in_dense_areas(spark, tmp_path):
    codes = [f"A{number % 1150}" for number in range(1200)]
    data_dir = write_inputs(
        tmp_path,
        city=[
            (n, "Aldo", None, *(Decimal(f"{degrees:.6f}") for degrees in position))
            for n, position in enumerate(PROBES)
        ],
        airport_catalogue=[
            (code, None, *position, None)
            for code, position in zip(codes, generate_positions(3, 1200))
        ],
    )
    expected = run_sql(data_dir, load_sql_definition("top_airports_per_city"))
    assert_same_rows(top_airports_per_city(spark, data_dir), expected, 1e-6)


def test_nearest_few_aggregates_dense_area_weights_without_enumerating_all_pairs(spark):
    rng = random.Random(0)
    positions = [(rng.uniform(48, 48.2), rng.uniform(11, 11.3)) for _ in range(3300)]
    points = make_positions_df(spark, "point", positions[300:]).withColumn(
        "weight", lit(1)
    )
    result = nearest_few(
        make_positions_df(spark, "probe", positions[:300]), points, 50, 10, "weight"
    )
    row_count, total_weight = result.agg(F.count("*"), F.sum("weight")).first()
    assert total_weight == 300 * 3000 and row_count < 0.15 * total_weight
