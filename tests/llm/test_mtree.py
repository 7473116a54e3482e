"""Test that M-tree search matches brute force and that its stored bounds are valid and prune candidates."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kerbflow.llm.mtree import (
    ROOT_PAGE_ID,
    BestFirstSearch,
    build_index,
    bulk_load,
    search_index,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import make_df, to_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict, query_ids, k):
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        top_k = sorted(
            (-float(np.dot(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        )


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 16))
    centroids *= 200 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(30, size=count)] + rng.normal(size=(count, 16))
    ).round()


def test_sharded_batched_search_is_exact_with_ties_and_skew(spark):
    rng = np.random.default_rng(1)
    points = [
        *rng.integers(-3, 4, size=(400, 4)),
        *[np.array([3, 3, 2, 3])] * 200,
        np.zeros(4),
    ]
    vectors = {
        vec_id: point.astype(float).tolist()
        for vec_id, point in zip(rng.permutation(601).tolist(), points)
    }
    df = add_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, vectors.items()))
    result_df = search_index(
        build_index(df, shard_rows=200, page_size=4), df.filter("vec_id % 3 = 0"), 7, 64
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        brute_force_knn(vectors, range(0, 601, 3), 7)
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    mismatched_dim_rows = [(14, [1.0]), (15, [])]
    valid = {1: [1.0, 2.0], 2: [0.0, 0.0], 2**62 + 1: [-1.0, 0.0]}
    df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [*invalid_rows, *mismatched_dim_rows, *valid.items(), (1, valid[1])],
    )
    assert to_sorted_rows(search_index(build_index(df), df, 20)) == to_sorted_rows(
        brute_force_knn(valid, valid, 20)
    )


def test_handles_empty_index_or_queries(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [2.0])])
    index = build_index(single_row_df)
    assert (
        search_index(build_index(empty_df), single_row_df, 3).count()
        == search_index(index, empty_df, 3).count()
        == 0
    )
    assert to_sorted_rows(search_index(index, single_row_df, 3, skip_own_id=False)) == [
        (1, 1, 1, 4.0)
    ]


def test_covering_radii_and_parent_distances_are_correct():
    pages = dict(
        bulk_load(np.arange(2000), generate_clustered_vectors(2000), page_size=8)
    )

    def validate_and_collect_points(page_id, routing_point):
        page = pages[page_id]
        points = page.points.reshape(len(page.targets), -1)
        assert len(points) <= 8
        assert routing_point is None or page.to_parent == pytest.approx(
            np.linalg.norm(points - routing_point, axis=1)
        )
        if page.leaf:
            return points
        subtrees = [
            validate_and_collect_points(child, point)
            for child, point in zip(page.targets, points)
        ]
        max_distances = [
            np.linalg.norm(subtree - point, axis=1).max()
            for subtree, point in zip(subtrees, points)
        ]
        assert page.radii == pytest.approx(max_distances)
        return np.concatenate(subtrees)

    assert len(validate_and_collect_points(ROOT_PAGE_ID, None)) == 2000


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    vectors = generate_clustered_vectors(6000)
    search = BestFirstSearch(
        dict(bulk_load(np.arange(6000), vectors, 64)), vectors[:100], 10
    ).run()
    assert (
        search.ids
        == np.argsort(-vectors[:100] @ vectors.T, axis=1, kind="stable")[:, :10]
    ).all()
    assert search.products < 0.2 * 100 * 6000
