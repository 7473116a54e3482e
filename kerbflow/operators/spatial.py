"""Exact radius and nearest-neighbour searches on the globe.

`probes` are the query locations and `points` are the locations searched. Both must have valid `latitude` and
`longitude` columns. The `by` columns are additional equi-join keys. All other column names must differ.

Positions are converted to unit vectors and indexed in a 3D grid, and each probe is joined to the at most eight
cells that its search radius overlaps. Dense cells are subdivided rather than compared point by point, and each
subcell is pruned, aggregated or subdivided again based on its bounding box. Evenly distributed data needs one
join, and a hotspot that holds a third of all points does not degrade into a cross join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kerbflow.functions.geo import chord_length, distance_km, unit_vector
from kerbflow.operators.groups import union_all
from kerbflow.operators.joins import broadcast_if_small, skew_join
from kerbflow.runtime import materialize, materialize_with_metrics

# A cell with more than CELL_CAPACITY points is split into SPLIT_FACTOR subcells along each axis.
CELL_CAPACITY = 128
SPLIT_FACTOR = 4

# The tile key column, and the approximate number of candidate pairs per tile and per task.
TILE_COLUMN = "_tile"
TILE_PAIRS = 1_000_000
PAIRS_PER_TASK = 4_000_000

# Floating-point tolerance on the unit sphere, equivalent to a fraction of a millimetre.
EPSILON = 1e-11

Aggregators = Mapping[str, Callable[[str], Column]]

_AXES = ("x", "y", "z")
_POSITION_COLUMNS = ("latitude", "longitude")


def radius_join(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    by: Sequence[str] = (),
    tiled: bool = False,
) -> DataFrame:
    """Return one row per probe-point pair at most `radius_km` apart, with the columns of both and `distance_km`.

    The pair count grows quadratically with density. With `tiled`, the result also has `TILE_COLUMN`. All pairs for
    a point share one tile and are produced in one task, so an aggregation or window keyed on `TILE_COLUMN` needs
    no shuffle.
    """
    traversal = _GridTraversal.within(probes, points, by, radius_km)
    if tiled:
        return traversal.tiled_pairs().filter(col("distance_km") <= radius_km)
    while traversal.split_crowded():
        traversal.descend(materialize(traversal.parts_in_reach()))
    return traversal.pairs().filter(col("distance_km") <= radius_km)


def summarize_within_radius(
    probes: DataFrame,
    points: DataFrame,
    radius_km: float,
    aggregators: Aggregators,
    by: Sequence[str] = (),
    wanted: Column | bool = True,
    conclusive: Column | bool = True,
) -> DataFrame:
    """Partially aggregate the points within `radius_km` of each probe without enumerating every pair.

    Each result row has a probe's columns and the `aggregators` columns, either from a single point or aggregated
    over a subcell by the given function, such as `F.sum` or `F.max`. Every point in range contributes to exactly
    one row per probe, so re-aggregating gives the exact result. Two optional predicates apply to these rows: rows
    that fail `wanted` are pruned, and subcells that fail `conclusive` are expanded instead of returned as aggregates.
    """
    can_aggregate = (col("_far") <= chord_length(radius_km) - EPSILON) & conclusive
    traversal = _GridTraversal.within(probes, points, by, radius_km)
    partial_results = []
    while traversal.split_crowded():
        subcells = materialize(
            traversal.parts_in_reach(aggregators).filter(lit(wanted))
        )
        partial_results.append(subcells.filter(can_aggregate))
        traversal.descend(subcells.filter(~can_aggregate))
    partial_results.append(
        traversal.pairs().filter(lit(wanted) & (col("distance_km") <= radius_km))
    )
    return union_all(df.select(*probes.columns, *aggregators) for df in partial_results)


def nearest_neighbour_join(
    probes: DataFrame, points: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Inner-join each distinct probe row to its nearest point, at any distance, and add `distance_km`.

    Ties go to the point whose payload columns sort first. Probe rows must not contain nulls.
    """
    payload_columns = _payload(points, by)
    min_payload = F.min(struct(*payload_columns)).alias("_lowest")
    unique_points = materialize(
        points.groupBy(*by, *_POSITION_COLUMNS)
        .agg(min_payload)
        .select(*by, *_POSITION_COLUMNS, "_lowest.*")
    )

    # Eight root cells that meet at the centre of the Earth cover the globe. All their points are in range of every
    # probe, so they are split unless they are nearly empty.
    traversal = _GridTraversal(
        probes, unique_points, by, reach=2 + EPSILON, side=1 + EPSILON
    )
    capacity = SPLIT_FACTOR
    while traversal.split_crowded(capacity):
        capacity = CELL_CAPACITY
        # Every bounding box contains a point, so the smallest `_far` is an upper bound on the nearest distance.
        upper_bounds = (
            traversal.parts_in_reach()
            .groupBy(*probes.columns)
            .agg((F.min("_far") + EPSILON).alias("_certain"))
        )
        traversal.shorten_reach(upper_bounds)
        traversal.descend(materialize(traversal.parts_in_reach()))
    nearest = F.min(struct("distance_km", *payload_columns)).alias("_best")
    return (
        traversal.pairs()
        .groupBy(*probes.columns)
        .agg(nearest)
        .select(*probes.columns, "_best.*")
    )


def nearest_few(
    probes: DataFrame, points: DataFrame, radius_km: float, k: int, weight: str
) -> DataFrame:
    """Return each probe's weighted k-nearest neighbours within `radius_km`, plus the weight of the other points.

    As in `radius_join`, rows are probe-point pairs with `distance_km`. They include the nearest points up to a
    cumulative `weight` of `k`. More distant points in range may be aggregated into rows where only the probe
    columns and the weight are populated.
    """
    probe_window = Window.partitionBy(*probes.columns)
    kth_distance_bound = when(
        F.sum(weight).over(probe_window.orderBy("_far")) >= k, col("_far")
    )
    exceeds_bound = col("_near") > F.min("_enough").over(probe_window) + EPSILON
    can_aggregate = (
        exceeds_bound & (col("_far") <= chord_length(radius_km) - EPSILON)
    ).eqNullSafe(True)
    traversal = _GridTraversal.within(probes, points, (), radius_km)
    capacity = CELL_CAPACITY
    aggregated_dfs = []
    while traversal.split_crowded(capacity):
        capacity = 2 * k
        subcells = traversal.parts_in_reach({weight: F.sum}).withColumn(
            "_enough", kth_distance_bound
        )
        subcells = materialize(subcells.withColumn("_whole", can_aggregate))
        aggregated_dfs.append(subcells.filter("_whole").select(*probes.columns, weight))
        traversal.descend(subcells.filter(~col("_whole")))
    pairs = traversal.pairs().filter(col("distance_km") <= radius_km)
    return (
        pairs.unionByName(union_all(aggregated_dfs), allowMissingColumns=True)
        if aggregated_dfs
        else pairs
    )


def grid_cell(side_km: float) -> Column:
    """Return the numeric ID of the grid cell with edge length `side_km` that contains the row's position."""
    side = chord_length(side_km)
    cells_per_axis = 2 * int(1 / side) + 4
    if cells_per_axis**3 >= 2**63:
        raise ValueError(f"cells of {side_km} km are too small to number")
    x, y, z = (
        floor(coordinate / side) for coordinate in unit_vector(*_POSITION_COLUMNS)
    )
    return (x * cells_per_axis + y) * cells_per_axis + z


class _GridTraversal:
    """Top-down grid traversal that tracks the unresolved points and the probes searching their cells at each level."""

    def __init__(
        self,
        probes: DataFrame,
        points: DataFrame,
        by: Sequence[str],
        reach: float,
        side: float,
    ):
        self._probe = probes.columns
        self._payload = _payload(points, by)
        self._cell = [*by, *(f"_cell_{axis}" for axis in _AXES)]
        self._side = side
        self._compared: list[DataFrame] = []
        self._placed = (
            _add_unit_vector(points, "_point")
            .withColumnsRenamed(
                {"latitude": "_point_latitude", "longitude": "_point_longitude"}
            )
            .withColumns(self._cube("_cell"))
        )
        self._asking = _add_unit_vector(probes, "_probe").withColumn(
            "_reach", lit(reach)
        )
        for axis in _AXES:
            centre = col(f"_probe_{axis}")
            low = greatest(centre - reach, lit(-1.0))
            high = least(centre + reach, lit(1.0))
            cell_indices = sequence(floor(low / side), floor(high / side))
            self._asking = self._asking.withColumn(
                f"_cell_{axis}", explode(cell_indices)
            )

    @classmethod
    def within(
        cls, probes: DataFrame, points: DataFrame, by: Sequence[str], radius_km: float
    ) -> _GridTraversal:
        """Create a radius search whose cells are twice as wide as the search diameter.

        Comparing a few extra points is cheaper than shuffling each probe to more cells.
        """
        reach = chord_length(radius_km) + EPSILON
        return cls(probes, points, by, reach, side=4 * reach)

    def split_crowded(self, capacity: int = CELL_CAPACITY) -> bool:
        """Split dense cells and compare sparse cells point by point. Return whether any cell was split."""
        is_dense = count("*") > capacity
        if self._compared:
            # Coincident points gain nothing from a split; their bounding box was evaluated at the previous level.
            is_dense &= (
                sum(F.max(f"_point_{axis}") - F.min(f"_point_{axis}") for axis in _AXES)
                > EPSILON
            )
        dense_cells = (
            self._placed.groupBy(*self._cell)
            .agg(is_dense.alias("_crowded"))
            .filter("_crowded")
            .drop("_crowded")
        )
        dense_cells, metrics = materialize_with_metrics(dense_cells, cubes=count("*"))
        if not metrics["cubes"]:
            return False
        self._compared.append(
            self._compare(self._placed.join(dense_cells, self._cell, "left_anti"))
        )
        self._side /= SPLIT_FACTOR
        self._placed = materialize(
            self._placed.join(dense_cells, self._cell, "left_semi").withColumns(
                self._cube("_part")
            )
        )
        return True

    def parts_in_reach(self, aggregators: Aggregators | None = None) -> DataFrame:
        """Join each probe to the subcells within its search radius, including their aggregates.

        `_near` and `_far` are the minimum and maximum distances from the probe to the subcell's bounding box.
        """
        subcells = self._placed.groupBy(
            *self._cell, *(f"_part_{axis}" for axis in _AXES)
        ).agg(
            *(F.min(f"_point_{axis}").alias(f"_low_{axis}") for axis in _AXES),
            *(F.max(f"_point_{axis}").alias(f"_high_{axis}") for axis in _AXES),
            *(
                agg_func(name).alias(name)
                for name, agg_func in (aggregators or {}).items()
            ),
        )
        axis_offsets = [
            (
                col(f"_low_{axis}") - col(f"_probe_{axis}"),
                col(f"_probe_{axis}") - col(f"_high_{axis}"),
            )
            for axis in _AXES
        ]
        min_distance = _euclidean_norm(
            [greatest(below, above, lit(0.0)) for below, above in axis_offsets]
        )
        max_distance = _euclidean_norm(
            [least(below, above) for below, above in axis_offsets]
        )
        bbox_columns = [
            f"_{bound}_{axis}" for bound in ("low", "high") for axis in _AXES
        ]
        in_range_df = self._asking.join(subcells, self._cell).filter(
            min_distance <= col("_reach")
        )
        return in_range_df.withColumns(
            {"_near": min_distance, "_far": max_distance}
        ).drop(*bbox_columns)

    def shorten_reach(self, upper_bounds: DataFrame) -> None:
        """Cap each probe's search radius at its `_certain` distance in `upper_bounds`."""
        bounded_probes = self._asking.join(upper_bounds, self._probe)
        self._asking = bounded_probes.withColumn(
            "_reach", least("_reach", "_certain")
        ).drop("_certain")

    def descend(self, unresolved_subcells: DataFrame) -> None:
        """Descend one grid level into `unresolved_subcells`, a subset of the rows from `parts_in_reach`."""
        subcell_keys = {f"_cell_{axis}": col(f"_part_{axis}") for axis in _AXES}
        self._asking = unresolved_subcells.withColumns(subcell_keys).select(
            *self._asking.columns
        )
        probed_cells = self._asking.select(*self._cell).distinct()
        self._placed = skew_join(
            self._placed.withColumns(subcell_keys),
            probed_cells,
            self._cell,
            "left_semi",
        )

    def pairs(self) -> DataFrame:
        """Return the individual probe-point pairs within the search radius, across all levels."""
        return union_all([*self._compared, self._compare(self._placed)])

    def tiled_pairs(self) -> DataFrame:
        """Return the top-level `pairs` using a salted join, partitioned by `TILE_COLUMN`.

        Each tile holds one hash bucket of a cell's points and all of the cell's probes.
        """
        point_counts = self._placed.groupBy(*self._cell).agg(
            count("*").alias("_points")
        )
        probe_counts = self._asking.groupBy(*self._cell).agg(
            count("*").alias("_probes")
        )
        pair_count = col("_points") * col("_probes")
        cells, metrics = materialize_with_metrics(
            point_counts.join(probe_counts, self._cell),
            cubes=count("*"),
            pairs=zeroifnull(F.sum(pair_count)),
        )
        num_salts = least(ceil(pair_count / TILE_PAIRS), "_points").alias("_shares")
        cells = broadcast_if_small(
            cells.select(*self._cell, num_salts), metrics["cubes"]
        )
        num_partitions = max(
            metrics["pairs"] // PAIRS_PER_TASK,
            cells.sparkSession.sparkContext.defaultParallelism,
        )

        def partition_by_tile(df: DataFrame, salt: Column) -> DataFrame:
            salted_df = df.join(cells, self._cell).withColumn("_share", salt)
            return salted_df.select(
                *df.columns, struct(*self._cell, "_share").alias(TILE_COLUMN)
            ).repartition(num_partitions, TILE_COLUMN)

        points = partition_by_tile(
            self._placed, pmod(xxhash64(*self._placed.columns), col("_shares"))
        )
        probes = partition_by_tile(
            self._asking, explode(sequence(lit(0), col("_shares") - 1))
        )
        return self._in_reach(
            points.drop(*self._cell).join(probes.hint("merge"), TILE_COLUMN),
            TILE_COLUMN,
        )

    def _compare(self, indexed_points: DataFrame) -> DataFrame:
        return self._in_reach(skew_join(self._asking, indexed_points, self._cell))

    def _in_reach(self, candidates: DataFrame, *extra_columns: str) -> DataFrame:
        chord_distance = _euclidean_norm(
            [col(f"_probe_{axis}") - col(f"_point_{axis}") for axis in _AXES]
        )
        distance = distance_km(
            *_POSITION_COLUMNS, "_point_latitude", "_point_longitude"
        ).alias("distance_km")
        return candidates.filter(chord_distance <= col("_reach")).select(
            *self._probe, *self._payload, distance, *extra_columns
        )

    def _cube(self, prefix: str) -> dict[str, Column]:
        return {
            f"{prefix}_{axis}": floor(col(f"_point_{axis}") / self._side)
            for axis in _AXES
        }


def _payload(points: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in points.columns if name not in (*_POSITION_COLUMNS, *by)]


def _add_unit_vector(df: DataFrame, prefix: str) -> DataFrame:
    return df.withColumns(
        {
            f"{prefix}_{axis}": value
            for axis, value in zip(_AXES, unit_vector(*_POSITION_COLUMNS))
        }
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
