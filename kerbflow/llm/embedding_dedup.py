"""Embedding near-duplicate detection using an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to the Voronoi cell
of its nearest pivot (its home cell, where it is a resident). The segment between residents of two different cells
crosses the bisector of their pivots, so by the triangle inequality their distances to that boundary sum to at most
their distance to each other. In any matching pair, one vector is therefore within half the radius of the boundary,
and only such vectors need to be replicated to the other cell.

Each label is partitioned using pivots sampled from its own vectors, and oversized cells are split recursively. Cells
are then self-joined independently, in tiles of bounded size. Pivots cannot split a cluster of near-duplicates, but
vectors within half the radius of their pivot (the cell's core) all match each other and are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby, islice
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_position,
    ceil,
    col,
    concat,
    concat_ws,
    count_if,
    element_at,
    exists,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from kerbflow.llm.tasks import chunk_by_weight, map_groups, materialize_to_storage
from kerbflow.llm.tiles import (
    LINK_SCHEMA,
    TILE_KEY,
    get_comparison_sides,
    into_tiles,
    select_representatives,
    summarize_links,
    with_components,
)
from kerbflow.llm.vectors import is_finite
from kerbflow.operators.groups import union_all, add_group_aggregates
from kerbflow.operators.joins import skew_join

MIN_PIVOTS = 4
# A cell is processed in partitions that each receive all of its pivots and this many vectors per pivot.
PART_ROWS_PER_PIVOT = 64
ROUNDING_TOLERANCE = 1e-6
SCRATCH_VALUES = 1 << 20
RESIDENT = -1
# Members are shuffled without their vectors. This join key reattaches them even if an id is duplicated.
KEY_COLUMNS = ["id", "digest"]


class PartitioningConfig(NamedTuple):
    radius: float
    cell_rows: int
    max_pivots: int

    def pivots_for(self, size: Column) -> Column:
        return least(
            greatest(ceil(size / self.cell_rows), lit(MIN_PIVOTS)), lit(self.max_pivots)
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 512,
    max_pivots: int = 2048,
    block_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Link vectors that share a label and have a double-precision cosine similarity of at least `threshold`.

    Returns each row's id, `n_links` (number of other rows linked directly), `component_id` (minimum id in its
    connected component) and `kept` (whether its id equals `component_id`). Each split samples one pivot per
    `cell_rows` vectors, up to `max_pivots`; cells that remain large are split into blocks of `block_rows`. These
    three tuning parameters do not affect the result.

    A vector has no links if it is null, empty or zero, or has a null or non-finite component or a null label.
    Vectors of different dimensions never link. Duplicate rows are treated like any other duplicates. Rows with a null
    id are dropped, and empty input returns no rows. With `label_column=None`, all vectors are compared.
    """
    if not -1 <= threshold <= 1 or min(cell_rows, max_pivots, block_rows) < 1:
        raise ValueError(
            "the threshold is a cosine, from -1 to 1, and sizes must be positive"
        )
    label = col(label_column) if label_column else lit("")
    vector = col(vector_column).cast("array<double>")
    is_valid = (
        label.isNotNull()
        & is_finite(vector)
        & exists(vector, lambda component: component != 0)
    )
    root_cell = concat_ws(":", F.size(vector), label.cast("string"))
    fingerprint = struct(
        xxhash64(root_cell, vector).alias("high"),
        xxhash64(vector, root_cell).alias("low"),
    )
    rows = vectors.filter(col(id_column).isNotNull()).select(
        col(id_column).cast("long").alias("id"),
        root_cell.alias("cell"),
        vector.alias("vector"),
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    distinct = select_representatives(rows, "cell", "vector").withColumn(
        "digest", col("fingerprint.high")
    )

    members = _build_cell_members(
        distinct,
        PartitioningConfig(math.sqrt(2 - 2 * threshold), cell_rows, max_pivots),
        block_rows,
    )
    tiles = into_tiles(
        members.drop("core_copies", "core_first"), ["cell"], lit(1), block_rows
    )
    tile_links = map_groups(
        tiles.join(distinct.select(*KEY_COLUMNS, "vector"), KEY_COLUMNS),
        ["cell", *TILE_KEY],
        lambda tile: _join_tile(list(tile), threshold),
        LINK_SCHEMA,
        order=["id"],
    )
    core_links = members.filter("core").select(
        "id",
        (col("core_copies") - col("copies")).alias("links"),
        col("core_first").alias("lowest"),
    )
    components = with_components(
        rows.select("id", "fingerprint"),
        distinct,
        materialize_to_storage(tile_links.unionByName(core_links)),
    )
    return components.select(
        col("id").alias(id_column), "n_links", "component_id", "kept"
    )


def _build_cell_members(
    distinct: DataFrame, config: PartitioningConfig, block_rows: int
) -> DataFrame:
    """Split cells while it reduces cost, and return the members of the leaf cells without their vectors.

    Pairs within the core need no comparison, nor do pairs of replicas created by the same split. Members outside
    the cell's largest such class are marked `resident`.
    """
    size = col("size")
    cell_aggs = {"size": F.count("*"), "first": F.min("id")}
    empty_array = array().cast("array<long>")
    pending = add_group_aggregates(distinct, ["cell"], **cell_aggs).withColumns(
        {"homes": empty_array, "ceded": empty_array}
    )
    leaf_dfs = []
    for depth in count(1):
        class_flags = [
            col("core"),
            *(col("homes")[level] != RESIDENT for level in range(depth)),
        ]
        assignments = _split_cells(pending, config)
        cell_stats = assignments.groupBy("cell", "parent_size").agg(
            *(aggregate.alias(name) for name, aggregate in cell_aggs.items()),
            array(*map(count_if, class_flags)).alias("class_sizes"),
            F.sum(when(col("core"), col("copies"))).alias("core_copies"),
            F.min(when(col("core"), col("id"))).alias("core_first"),
        )
        max_class_size = array_max("class_sizes")
        cell_stats = materialize_to_storage(
            cell_stats.withColumn(
                "crowded", _should_split(size - max_class_size, config, block_rows)
            )
        )
        members = skew_join(assignments.drop("parent_size"), cell_stats, ["cell"])
        is_resident = ~element_at(
            array(*class_flags),
            array_position("class_sizes", max_class_size).cast("int"),
        )
        leaf_members = members.filter(~col("crowded")).withColumn(
            "resident", is_resident
        )
        leaf_dfs.append(
            leaf_members.drop(*cell_aggs, "parent_size", "class_sizes", "crowded")
        )
        if cell_stats.filter("crowded").isEmpty():
            return union_all(leaf_dfs)
        pending = members.filter("crowded").join(
            distinct.select(*KEY_COLUMNS, "vector"), KEY_COLUMNS
        )


def _should_split(
    resident_count: Column, config: PartitioningConfig, block_rows: int
) -> Column:
    """Check whether another split is expected to replicate fewer rows than tiling and halve the cell's pair count.

    The replication factor is estimated from the previous split. That split must have at least halved the cell size,
    which guarantees termination.
    """
    size = col("size")
    replication = try_divide(size, resident_count)
    reduces_cost = (replication < resident_count / block_rows) & (
        2 * replication * replication < config.pivots_for(size)
    )
    return reduces_cost.eqNullSafe(True) & (2 * size <= col("parent_size"))


def _split_cells(members: DataFrame, config: PartitioningConfig) -> DataFrame:
    """Split each cell into child cells, emitting one row for a member's home cell and one per replica.

    For each split so far, `homes` holds a replica's home pivot. `ceded` lists the lower-numbered pivots that a
    resident is replicated to; pairs with their residents are handled in those cells. Pivot ids are unique across levels.
    """
    size, home = col("size"), col("home")
    num_pivots = config.pivots_for(size)
    num_parts = ceil(size / (PART_ROWS_PER_PIVOT * num_pivots))
    is_sampled = (pmod(xxhash64("id", "cell"), size) < num_pivots) | (
        col("id") == col("first")
    )
    all_parts = explode(sequence(lit(0), num_parts - 1)).alias("part")
    sample = members.filter(is_sampled).select(
        "cell", "id", "vector", all_parts, lit(False).alias("to_place")
    )
    passthrough_columns = ["cell", *KEY_COLUMNS, "copies", "size", "homes", "ceded"]
    part_id = pmod(xxhash64("id"), num_parts).alias("part")
    partitioned = members.select(
        *passthrough_columns, "vector", part_id, lit(True).alias("to_place")
    )

    def assign_to_pivots(rows):
        groups = (group for _, group in groupby(rows, attrgetter("to_place")))
        get_passthrough = attrgetter(*passthrough_columns)
        pivots, pivot_distances = _select_pivots(
            _unit_vectors(islice(next(groups), config.max_pivots)), config.radius
        )
        for batch in chunk_by_weight(
            next(groups, ()), lambda row: len(row.vector) + len(pivots), SCRATCH_VALUES
        ):
            offset = len(batch[0].homes) * config.max_pivots
            for row, nearest, replica_mask, is_central in zip(
                batch,
                *_assign_cells(
                    _unit_vectors(batch), pivots, pivot_distances, config.radius
                ),
            ):
                yield *get_passthrough(row), offset + nearest, offset + np.flatnonzero(
                    replica_mask
                ), is_central

    schema = (
        "cell string, id long, digest long, copies long, parent_size long, homes array<long>, ceded array<long>, "
        "home long, visits array<long>, central boolean"
    )
    rows = partitioned.unionByName(sample, allowMissingColumns=True)
    assignments = materialize_to_storage(
        map_groups(
            rows, ["cell", "part"], assign_to_pivots, schema, order=["to_place", "id"]
        )
    )
    is_home_cell = col("pivot") == home
    lower_pivots = F.filter("visits", lambda pivot: pivot < home)
    child_columns = {
        "cell": concat_ws("/", "pivot", "cell"),
        "homes": array_append("homes", when(is_home_cell, RESIDENT).otherwise(home)),
        "ceded": when(is_home_cell, concat("ceded", lower_pivots)).otherwise(
            col("ceded")
        ),
    }
    return (
        assignments.withColumn("pivot", explode(array_append("visits", home)))
        .withColumns(child_columns)
        .withColumn("core", col("central") & (array_max("homes") == RESIDENT))
        .drop("pivot", "home", "visits", "central")
    )


def _select_pivots(sample: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivots and their pairwise distance matrix.

    Sampled points within twice the radius are merged into their centroid so that cell boundaries do not split a
    cluster of near-duplicates.
    """
    unassigned = np.ones(len(sample), bool)
    centroids = []
    for idx, neighbors in enumerate(
        sample @ sample.T >= 1 - 2 * radius**2 - ROUNDING_TOLERANCE
    ):
        if unassigned[idx]:
            centroids.append(sample[neighbors & unassigned].mean(axis=0))
            unassigned &= ~neighbors
    pivots = np.stack(centroids)
    squared_norms = (pivots**2).sum(axis=1)
    return pivots, np.sqrt(
        (squared_norms[:, None] + squared_norms - 2 * pivots @ pivots.T).clip(min=0)
    )


def _assign_cells(
    unit_vectors: np.ndarray,
    pivots: np.ndarray,
    pivot_distances: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest pivot, replica mask and central flag.

    The mask selects other cells whose boundary is within half the radius. The flag is set if the nearest pivot is
    within half the radius.
    """
    scores = unit_vectors @ pivots.T - (pivots**2).sum(axis=1) / 2
    nearest = scores.argmax(axis=1)
    max_scores = scores.max(axis=1)
    # The score difference equals the distance to the boundary times the distance between the two pivots.
    replica_mask = (
        max_scores[:, None] - scores
        <= pivot_distances[nearest] * radius / 2 + ROUNDING_TOLERANCE
    )
    replica_mask[np.arange(len(unit_vectors)), nearest] = False
    return (
        nearest,
        replica_mask,
        1 - 2 * max_scores <= (radius / 2) ** 2 - ROUNDING_TOLERANCE,
    )


def _join_tile(tile: Sequence[Any], threshold: float) -> Iterator[tuple[int, int, int]]:
    unit_vectors = _unit_vectors(tile)
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for residents, others in get_comparison_sides(tile):
        adjacency[np.ix_(residents, others)] = (
            unit_vectors[residents] @ unit_vectors[others].T >= threshold
        )
    np.fill_diagonal(adjacency, False)
    adjacency |= adjacency.T
    # Avoid double counting: skip a pair if, in any split, both were replicas or they also share a lower-numbered cell.
    home_pivots = np.stack([member.homes for member in tile])
    in_core = np.array([member.core for member in tile])
    is_replica = home_pivots != RESIDENT
    for idx in np.flatnonzero(adjacency.any(axis=1)):
        handled_elsewhere = is_replica & is_replica[idx] | np.isin(
            home_pivots, tile[idx].ceded
        )
        adjacency[idx, handled_elsewhere.any(axis=1) | in_core & in_core[idx]] = False
    return summarize_links(tile, adjacency & adjacency.T)


def _unit_vectors(rows: Iterable[Any]) -> np.ndarray:
    """Return the rows' vectors, L2-normalized."""
    vectors = np.stack([row.vector for row in rows])
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
