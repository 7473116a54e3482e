"""Exact top-k maximum inner product search using M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each indexed vector is augmented with a component that raises its norm to the
maximum norm, and queries are padded with zero. A higher inner product then means a smaller Euclidean distance.

Vectors are hash-partitioned into shards of bounded size, and each shard is bulk-loaded into a tree stored as one row
per page. Queries run against every tree in blocks, so a task holds at most one tree and one block in memory.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from kerbflow.llm.arrays import run_starts
from kerbflow.llm.tasks import map_groups, materialize_to_storage
from kerbflow.llm.vectors import is_finite
from kerbflow.operators.groups import top_per_key

ROOT_PAGE_ID = 0
ROUNDING_TOLERANCE = 1e-6
PAGE_SCHEMA = "leaf boolean, targets array<long>, points array<double>, radii array<double>, to_parent array<double>"


class Page(NamedTuple):
    """An M-tree node. Each entry has a vector or child page id, a point, a covering radius and a parent distance."""

    leaf: bool
    targets: np.ndarray
    points: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray


class MTreeIndex(NamedTuple):
    pages: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = 16_384,
    page_size: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> MTreeIndex:
    """Build one M-tree per shard of about `shard_rows` vectors, and materialize the pages to shared storage.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate rows are
    indexed once.
    """
    if page_size < 4:
        raise ValueError("a page must hold at least four entries")
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    num_shards = _num_partitions(valid_df, shard_rows)

    def build_shard(rows):
        rows = list({row.id: row for row in rows}.values())
        ids = np.array([row.id for row in rows])
        points = np.stack([row.vector for row in rows])
        for page_id, page in bulk_load(ids, points, page_size):
            yield rows[0].dimension, rows[0].shard, page_id, *page

    schema = f"dimension int, shard long, page long, {PAGE_SCHEMA}"
    sharded_df = valid_df.withColumn("shard", _hash_partition_id(num_shards))
    return MTreeIndex(
        materialize_to_storage(
            map_groups(
                sharded_df, ["dimension", "shard"], build_shard, schema, order=["id"]
            )
        ),
        num_shards,
    )


def search_index(
    index: MTreeIndex,
    queries: DataFrame,
    k: int,
    block_rows: int = 4096,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to `k` top matches per query by inner product: `query_id`, 1-based `rank`, matched id and `score`.

    Ties are broken by lowest id. Scores are doubles, so they are exact up to 2**53 for integer vectors. Only vectors
    of the same dimension are compared. Queries are filtered as in `build_index`, and either input may be empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_df = _filter_valid_vectors(queries, id_column, vector_column)
    num_blocks = _num_partitions(valid_df, block_rows)

    def search_shard(rows):
        pages, query_block = {}, {}
        for row in rows:
            if row.page is None:
                query_block[row.id] = row.vector
            else:
                pages[row.page] = Page(
                    row.leaf, row.targets, row.points, row.radii, row.to_parent
                )
        if pages and query_block:
            query_ids = np.array(list(query_block))
            result = BestFirstSearch(
                pages,
                np.stack(list(query_block.values())),
                k,
                query_ids if skip_own_id else None,
            ).run()
            for query_id, match_ids, scores in zip(
                query_block, result.ids, result.scores
            ):
                yield query_id, match_ids[scores > -np.inf], scores[scores > -np.inf]

    replicated_df = index.pages.withColumn(
        "block", _explode_partition_ids(num_blocks)
    ).unionByName(
        valid_df.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
            "shard", _explode_partition_ids(index.shards)
        ),
        allowMissingColumns=True,
    )
    schema = "query_id long, id array<long>, score array<double>"
    shard_results_df = map_groups(
        replicated_df, ["dimension", "shard", "block"], search_shard, schema
    )
    candidates_df = shard_results_df.select(
        "query_id", inline(arrays_zip("id", "score"))
    )
    top_k_df = top_per_key(
        candidates_df, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", col("id").alias(id_column), "score")


def bulk_load(
    ids: np.ndarray, vectors: np.ndarray, page_size: int
) -> Iterator[tuple[int, Page]]:
    """Build a tree top-down by assigning each point to its nearest sampled pivot, and yield (page id, page) pairs."""
    squared_norms = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    page_ids = count(ROOT_PAGE_ID + 1)
    rng = np.random.default_rng(0)

    def compute_distances(members: np.ndarray, pivot: int | None) -> np.ndarray:
        return (
            np.zeros(len(members))
            if pivot is None
            else np.linalg.norm(points[members] - points[pivot], axis=1)
        )

    stack = [(ROOT_PAGE_ID, np.arange(len(ids)), None)]
    while stack:
        page_id, members, parent = stack.pop()
        if len(members) <= page_size:
            radii = np.zeros(len(members))
            yield page_id, Page(
                True,
                ids[members],
                points[members].ravel(),
                radii,
                compute_distances(members, parent),
            )
            continue
        sampled_pivots = rng.choice(
            members, min(page_size - 1, 2 * len(members) // page_size), replace=False
        )
        assignments = (points[members] @ points[sampled_pivots].T).argmax(axis=1)
        children = []
        for pivot_idx in np.unique(assignments):
            cluster = members[assignments == pivot_idx]
            # Duplicate points all map to the same pivot, so split a cluster in half if it holds a majority.
            for subset in np.array_split(
                cluster, 2 if 2 * len(cluster) > len(members) else 1
            ):
                children.append((next(page_ids), subset, sampled_pivots[pivot_idx]))
        stack += children
        child_ids = np.array([child_id for child_id, _, _ in children])
        pivots = np.array([pivot for _, _, pivot in children])
        radii = np.array(
            [compute_distances(subset, pivot).max() for _, subset, pivot in children]
        )
        yield page_id, Page(
            False,
            child_ids,
            points[pivots].ravel(),
            radii,
            compute_distances(pivots, parent),
        )


class BestFirstSearch:
    """Best-first search of one tree for a block of queries. `ids` and `scores` hold each query's sorted running top-k.

    The priority queue pairs each page with the queries whose results it may improve, lowest distance bound first.
    `products` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        pages: Mapping[int, Page],
        queries: np.ndarray,
        k: int,
        own_ids: np.ndarray | None = None,
    ):
        self._pages = pages
        self._queries = queries
        self._own_ids = own_ids
        # All indexed points have the same norm, so distances can be derived from the inner product alone.
        self._squares = (queries**2).sum(axis=1) + (
            pages[ROOT_PAGE_ID].points[: queries.shape[1] + 1] ** 2
        ).sum()
        self._queue: list[tuple] = []
        self._arrivals = count()
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)
        self.products = 0

    def run(self) -> BestFirstSearch:
        self._visit(
            self._pages[ROOT_PAGE_ID],
            np.arange(len(self._queries)),
            np.zeros(len(self._queries)),
        )
        while self._queue:
            _, _, page_id, radius, query_idx, pivot_distances = heapq.heappop(
                self._queue
            )
            in_range = pivot_distances - radius <= self._reach(query_idx)
            if in_range.any():
                self._visit(
                    self._pages[page_id], query_idx[in_range], pivot_distances[in_range]
                )
        return self

    def _visit(
        self, page: Page, query_idx: np.ndarray, pivot_distances: np.ndarray
    ) -> None:
        in_range = (
            np.abs(pivot_distances[:, None] - page.to_parent) - page.radii
            <= self._reach(query_idx)[:, None]
        )
        query_idx = query_idx[in_range.any(axis=1)]
        entry_mask = in_range.any(axis=0)
        if not len(query_idx):
            return
        scores = (
            self._queries[query_idx]
            @ page.points.reshape(len(entry_mask), -1)[entry_mask, :-1].T
        )
        self.products += scores.size
        if page.leaf:
            self._keep_best(query_idx, page.targets[entry_mask], scores)
        else:
            self._enqueue(
                query_idx,
                page.targets[entry_mask],
                page.radii[entry_mask],
                self._distances(query_idx, scores),
            )

    def _enqueue(
        self,
        query_idx: np.ndarray,
        child_ids: np.ndarray,
        radii: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        """Enqueue each child page, with a separate entry for its nearest queries so that search radii shrink early."""
        nearest_entry = distances.argmin(axis=1)
        for entry_idx, (child_id, radius) in enumerate(zip(child_ids, radii)):
            for mask in (nearest_entry == entry_idx, nearest_entry != entry_idx):
                if mask.any():
                    pivot_distances = distances[mask, entry_idx]
                    bound = pivot_distances.mean() - radius
                    heapq.heappush(
                        self._queue,
                        (
                            bound,
                            next(self._arrivals),
                            child_id,
                            radius,
                            query_idx[mask],
                            pivot_distances,
                        ),
                    )

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_candidate = scores >= self.scores[query_idx, -1:]
        if self._own_ids is not None:
            is_candidate &= ids != self._own_ids[query_idx, None]
        rows, columns = is_candidate.nonzero()
        update_idx = query_idx[is_candidate.any(axis=1)]
        k = self.ids.shape[1]
        all_query_idx = np.concatenate([update_idx.repeat(k), query_idx[rows]])
        all_ids = np.concatenate([self.ids[update_idx].ravel(), ids[columns]])
        all_scores = np.concatenate(
            [self.scores[update_idx].ravel(), scores[rows, columns]]
        )
        order = np.lexsort((all_ids, -all_scores, all_query_idx))
        top_k_idx = order[run_starts(all_query_idx[order])[:, None] + np.arange(k)]
        self.ids[update_idx], self.scores[update_idx] = (
            all_ids[top_k_idx],
            all_scores[top_k_idx],
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt((self._squares[query_idx, None] - 2 * scores).clip(min=0))

    def _reach(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a point can enter or tie its top-k."""
        kth_distance = self._distances(query_idx, self.scores[query_idx, -1:])[:, 0]
        return kth_distance + ROUNDING_TOLERANCE * np.sqrt(self._squares[query_idx])


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = col(vector_column).cast("array<double>")
    df = vectors.select(col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return df.filter(col("id").isNotNull() & is_finite(col("vector"))).withColumn(
        "dimension", size("vector")
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    return max(1, -(-df.count() // rows_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))
