"""Compare graph algorithms with reference implementations using dense linear algebra and edge relaxation."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from kerbflow.analytics.network import airport_rank, shortest_routes_from_hub
from kerbflow.operators.graph import connected_components, page_rank, shortest_paths
from tests.support import (
    assert_same_rows,
    pairwise_distances_km,
    make_df,
    to_sorted_rows,
    query_rows,
)


def reference_page_rank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transition_matrix[nodes.index(target), nodes.index(source)] = weight
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def reference_shortest_paths(lengths: dict[tuple, float], origin) -> list[tuple]:
    min_costs = {origin: (0, 0.0)}
    previous_costs = None
    while min_costs != previous_costs:
        previous_costs = dict(min_costs)
        for (source, target), length in lengths.items():
            if source in min_costs:
                candidate = (min_costs[source][0] + 1, min_costs[source][1] + length)
                min_costs[target] = tuple(
                    map(min, candidate, min_costs.get(target, candidate))
                )
    return [(node, *costs) for node, costs in min_costs.items()]


def test_connected_components_on_chain_star_and_ring(spark):
    nodes = random.Random(1).sample(range(-500, 500), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    ring = nodes[690:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise(ring * 2),
        (900, 900),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_chain_of_50k_edges_is_single_component(spark):
    edges_df = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    assert to_sorted_rows(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 50_000)]


def test_shortest_paths_minimizes_hops_and_distance_independently(spark):
    lengths = {
        ("a", "d"): 10.0,
        ("a", "b"): 1.0,
        ("b", "c"): 0.0,
        ("c", "b"): 0.0,
        ("c", "d"): 1.0,
        ("d", "e"): 1.0,
        ("z", "a"): 1.0,
    }
    edges_df = make_df(
        spark,
        "source string, target string, length double",
        [(*edge, length) for edge, length in lengths.items()],
    )
    paths_df = shortest_paths(edges_df, make_df(spark, "node string", [("a",)]))
    assert to_sorted_rows(paths_df) == [
        ("a", 0, 0.0),
        ("b", 1, 1.0),
        ("c", 2, 1.0),
        ("d", 1, 2.0),
        ("e", 2, 3.0),
    ]


def test_page_rank_within_tolerance_on_slow_mixing_graph(spark):
    weights = {
        (0, 1): 1,
        (1, 0): 1,
        (2, 3): 5,
        (3, 2): 50,
        (3, 4): 1,
        **{(leaf, 0): 1 for leaf in range(5, 30)},
    }
    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    assert dict(to_sorted_rows(page_rank(edges_df))) == pytest.approx(
        reference_page_rank(weights), rel=1e-3
    )


def test_airport_rank(spark, data_dir):
    edges = query_rows(data_dir, "SELECT departure_icao, arrival_icao FROM flight")
    valid_edges = [
        (source, target)
        for source, target in edges
        if source != target and not {source, target} & {None, "", "N/D"}
    ]
    departures, arrivals = (Counter(codes) for codes in zip(*valid_edges))
    expected_ranks = reference_page_rank(Counter(valid_edges))
    rows = to_sorted_rows(airport_rank(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (code, arrivals[code], departures[code]) for code in expected_ranks
    ]
    assert {row[0]: row[3] for row in rows} == pytest.approx(expected_ranks, rel=1e-3)
    assert sum(row[3] for row in rows) == pytest.approx(1, abs=1e-9)


def test_shortest_routes_from_hub(spark, data_dir):
    valid_filter = "icao <> '' AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    catalogue = query_rows(
        data_dir,
        f"SELECT icao, latitude, longitude FROM airport_catalogue WHERE {valid_filter}",
    )
    nodes = {code: coordinates for code, *coordinates in reversed(catalogue)}
    edges = query_rows(data_dir, "SELECT departure_icao, arrival_icao FROM flight")
    arrivals = Counter(target for _, target in edges)
    hub = min(nodes, key=lambda code: (-arrivals[code], code))
    lengths = {
        (a, b): pairwise_distances_km([nodes[a]], [nodes[b]]).item()
        for a, b in set(edges)
        if a in nodes and b in nodes
    }
    assert_same_rows(
        shortest_routes_from_hub(spark, data_dir),
        reference_shortest_paths(lengths, hub),
        1e-6,
    )
