"""Test that the embedding range join finds the same pairs as a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, size

from kerbflow.llm.embedding_dedup import (
    _assign_cells,
    _select_pivots,
    find_embedding_duplicates,
)
from kerbflow.llm.tiles import into_tiles
from tests.llm.corpus import brute_force_components, add_conflicting_columns
from tests.support import make_df, to_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows, threshold):
    def is_similar(a, b):
        return (
            a[2] == b[2]
            and np.dot(a[1], b[1]) / math.hypot(*a[1]) / math.hypot(*b[1]) >= threshold
        )

    components = brute_force_components(rows, is_similar)
    return to_sorted_rows(
        (row[0], degree, min_id, row[0] == min_id)
        for row, (degree, min_id) in zip(rows, components)
    )


@pytest.fixture
def tiled(monkeypatch):
    """Capture the DataFrame returned by each call to `into_tiles`."""
    tiled_dfs = []

    def spy_into_tiles(*args):
        tiled_dfs.append(into_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr("kerbflow.llm.embedding_dedup.into_tiles", spy_into_tiles)
    return tiled_dfs


@pytest.mark.parametrize(
    ("dimension", "cell_rows", "block_rows"), [(3, 6, 2048), (5, 100, 25)]
)
def test_pairs_across_cells_and_tiles_are_counted_once(
    spark, dimension, cell_rows, block_rows
):
    rng = np.random.default_rng(dimension)
    random_vectors = rng.normal(size=(400, dimension))
    near_duplicates = 1 + rng.normal(scale=0.1, size=(200, dimension))
    vectors = [
        *random_vectors,
        *near_duplicates,
        *[random_vectors[0]] * 30,
        3 * random_vectors[1],
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in zip(ids, vectors)
    ]
    result_df = find_embedding_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), 0.98, cell_rows, block_rows=block_rows
    )
    assert to_sorted_rows(result_df) == brute_force_dedup(rows, 0.98)


def test_oversized_cells_are_split_without_missing_or_duplicate_pairs(spark, tiled):
    rng = np.random.default_rng(0)
    clusters = [
        centroid + rng.normal(scale=0.02, size=(60, 3))
        for centroid in rng.normal(size=(5, 3))
    ]
    vectors = np.concatenate([rng.normal(size=(1200, 3)), *clusters, clusters[0][:20]])
    rows = [
        (vec_id, vector.tolist(), 0)
        for vec_id, vector in enumerate(rng.permutation(vectors))
    ]
    result_df = find_embedding_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, rows),
        0.998,
        cell_rows=4,
        max_pivots=8,
        block_rows=8,
    )
    assert to_sorted_rows(result_df) == brute_force_dedup(rows, 0.998)
    depth, core_count, tiled_count = (
        tiled[0].agg(F.max(size("homes")), count_if("core"), count("*")).first()
    )
    assert depth >= 3 and core_count > 0 and tiled_count < 12 * len(rows)


def test_large_near_duplicate_cluster_is_counted_in_linear_work(spark, tiled):
    rng = np.random.default_rng(0)
    vectors = [
        *(1 + rng.normal(scale=0.03, size=(3000, 32))),
        *rng.normal(size=(1000, 32)),
    ]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    result_df = find_embedding_duplicates(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), cell_rows=16, block_rows=32
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(3000, 4000)]
    assert to_sorted_rows(result_df) == [
        *((vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)),
        *singletons,
    ]
    all_pairs_row_count = 3000 * 3000 / 32
    assert tiled[0].count() < all_pairs_row_count / 10


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0, 0.0], 1),
        (3, [1.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (4, [1e300, 0.0], 1),
        (5, [3.0, 4.0], 1),
        (5, [3.0, 4.0], 1),
        (6, [0.0, 1e-300], 1),
    ]
    result_df = find_embedding_duplicates(
        add_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows)), threshold=0.6
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (1, 2, 3, 3, *range(100, 112))
    ]
    assert to_sorted_rows(result_df) == to_sorted_rows(
        [
            *singletons,
            (4, 2, 4, True),
            (5, 3, 4, False),
            (5, 3, 4, False),
            (6, 2, 4, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_duplicates(
            make_df(spark, EMBEDDINGS_SCHEMA, []), label_column=None
        ).count()
        == 0
    )


def test_vectors_are_replicated_to_few_cells():
    vectors = np.random.default_rng(0).normal(size=(2000, 8))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    _, replica_mask, _ = _assign_cells(
        unit_vectors, *_select_pivots(unit_vectors[:100], radius=0.2), radius=0.2
    )
    assert 0 < replica_mask.mean() < 0.03
