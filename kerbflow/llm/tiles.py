"""Shared similarity join helpers: split cells into size-bounded tiles and group links into connected components.

Exact duplicates are joined through one representative. Each tile emits one row per linked member rather than per pair,
so a cluster of near-duplicates adds comparisons without the cost of buffering or shuffling pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from kerbflow.llm.tasks import chunk_by_weight, map_rows, materialize_to_storage
from kerbflow.operators.graph import connected_components
from kerbflow.operators.joins import skew_join

TILE_KEY = ("low_block", "high_block")
LINK_SCHEMA = "id long, links long, lowest long"
LINKS_PER_TASK = 500_000


def into_tiles(
    members: DataFrame, cell: Sequence[str], weight: Column, block_weight: int
) -> DataFrame:
    """Hash-partition each cell's members into blocks of about `block_weight`, then pair the blocks into tiles.

    Each member has an `id` and is either primary (`resident` is true) or secondary in its cell. A primary member is
    compared with every other member in exactly one tile. Secondary members need not be compared with each other, so
    in large cells they get separate blocks that are paired only with primary blocks. Cells with a single member or
    no primary member are dropped. `members` is read twice.
    """
    is_primary = col("resident")
    primary_blocks = col("home_blocks")
    secondary_blocks = col("guest_blocks")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_weight)

    block_counts = members.groupBy(*cell).agg(
        when(count("*") > 1, count_blocks(is_primary)).alias("home_blocks"),
        when(F.sum(weight) > block_weight, count_blocks(~is_primary))
        .otherwise(0)
        .alias("guest_blocks"),
    )
    in_primary_block = is_primary | (secondary_blocks == 0)
    id_hash = xxhash64("id")
    block = when(in_primary_block, pmod(id_hash, primary_blocks)).otherwise(
        primary_blocks + pmod(id_hash, secondary_blocks)
    )
    paired_blocks = when(in_primary_block, primary_blocks + secondary_blocks).otherwise(
        primary_blocks
    )
    return (
        skew_join(members, block_counts.filter(primary_blocks > 0), cell)
        .withColumns(
            {"block": block, "whole_cell": primary_blocks + secondary_blocks == 1}
        )
        .withColumn("facing", explode(sequence(lit(0), paired_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "facing"),
                "high_block": greatest("block", "facing"),
            }
        )
        .drop("home_blocks", "guest_blocks", "facing")
    )


def get_comparison_sides(tile: Sequence[Any]) -> list[tuple[list[int], list[int]]]:
    """Return the row indices to compare: each block's primary members against all members of the paired block."""
    low, high = tile[0].low_block, tile[0].high_block
    sides = [
        (
            [
                index
                for index, member in enumerate(tile)
                if member.block == left_block and member.resident
            ],
            [index for index, member in enumerate(tile) if member.block == right_block],
        )
        for left_block, right_block in {(low, high), (high, low)}
    ]
    return [(left, right) for left, right in sides if left and right]


def summarize_links(
    tile: Sequence[Any], adjacency: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (id, sum of neighbours' `copies`, minimum reachable id) for each linked member.

    `adjacency` must be symmetric and `tile` must be sorted by id.
    """
    copy_counts = np.array([member.copies for member in tile])
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            unvisited[frontier] = False
            for index in frontier:
                yield tile[index].id, copy_counts[adjacency[index]].sum(), tile[root].id
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)


def select_representatives(rows: DataFrame, *shared_columns: str) -> DataFrame:
    """Materialize one row per non-null `fingerprint`, with its minimum `id`, `copies` count and `shared_columns`."""
    shared_aggs = (any_value(name).alias(name) for name in shared_columns)
    groups = rows.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    return materialize_to_storage(
        groups.agg(F.min("id").alias("id"), count("*").alias("copies"), *shared_aggs)
    )


def compute_link_components(summaries: DataFrame) -> DataFrame:
    """Map each non-root `id` in the materialized link summaries to its `component`, the minimum reachable id.

    Each task first applies path compression to its links in bounded chunks. Shorter paths reduce the number of
    iterations over the full graph.
    """
    links = summaries.filter(col("id") != col("lowest")).select("id", "lowest")
    compressed_links = map_rows(
        links.coalesce(links.count() // LINKS_PER_TASK + 1),
        _compress_paths,
        "a long, b long",
    )
    return connected_components(compressed_links).withColumnRenamed("node", "id")


def with_components(
    rows: DataFrame, representatives: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to `rows`, using their representatives' materialized link summaries."""
    components = (
        representatives.select(
            "id",
            "fingerprint",
            (col("copies") - 1).alias("links"),
            col("id").alias("component"),
        )
        .unionByName(summaries.select("id", "links"), allowMissingColumns=True)
        .unionByName(compute_link_components(summaries), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            collect_list("fingerprint").alias("fingerprints"),
            F.sum("links").alias("n_links"),
            F.min("component").alias("component_id"),
        )
        .select(explode("fingerprints").alias("fingerprint"), "n_links", "component_id")
    )
    return (
        skew_join(rows, components, ["fingerprint"], "left")
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "component_id": coalesce("component_id", "id"),
            }
        )
        .withColumn("kept", col("id") == col("component_id"))
    )


def _compress_paths(links: Iterator[Any]) -> Iterator[tuple[int, int]]:
    """Run union-find per chunk and link each node to its root (minimum id), preserving connected components."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for chunk in chunk_by_weight(links, lambda _: 1, LINKS_PER_TASK):
        parents.clear()
        for link in chunk:
            low, high = sorted(map(find_root, link))
            if low != high:
                parents[high] = low
        yield from ((node, find_root(node)) for node in list(parents))
