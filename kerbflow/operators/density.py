"""Density-based clustering of geographic coordinates (DBSCAN; Ester et al., 1996)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from kerbflow.operators.graph import connected_components
from kerbflow.operators.groups import add_group_aggregates
from kerbflow.operators.joins import skew_join
from kerbflow.operators.spatial import summarize_within_radius, grid_cell
from kerbflow.runtime import materialize

_SITE_KEY = ["latitude", "longitude"]


def cluster_by_density(
    points: DataFrame, id_column: str, radius_km: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN and return each point's `neighbours` count (including itself), `kind` and `cluster`.

    Points with at least `min_neighbours` are `core`, other points within the radius of a core point are `border`,
    and the rest are `remote` (noise). Connected core points form a cluster, labelled with their minimum id. A border
    point takes the lowest cluster label within the radius. Points with identical coordinates are grouped as one site.
    """
    sites = materialize(
        points.groupBy(*_SITE_KEY).agg(
            count("*").alias("places"), F.min(id_column).alias("lowest_id")
        )
    )
    neighbour_counts = materialize(
        summarize_within_radius(
            sites.drop("places"), sites.drop("lowest_id"), radius_km, {"places": F.sum}
        )
        .groupBy(*_SITE_KEY, "lowest_id")
        .agg(F.sum("places").alias("neighbours"))
    )
    is_core = col("neighbours") >= min_neighbours
    core_sites = materialize(_label_cores(neighbour_counts.filter(is_core), radius_km))
    border_sites = (
        summarize_within_radius(
            neighbour_counts.filter(~is_core).select(*_SITE_KEY),
            core_sites,
            radius_km,
            {"cluster": F.min},
        )
        .groupBy(*_SITE_KEY)
        .agg(F.min("cluster").alias("cluster"))
    )
    point_type = (
        when(is_core, "core")
        .when(col("cluster").isNotNull(), "border")
        .otherwise("remote")
    )
    labelled_sites = neighbour_counts.join(
        core_sites.unionByName(border_sites), _SITE_KEY, "left"
    )
    return skew_join(points, labelled_sites, _SITE_KEY).select(
        id_column, "neighbours", point_type.alias("kind"), "cluster"
    )


def _label_cores(core_sites: DataFrame, radius_km: float) -> DataFrame:
    """Assign a `cluster` label to each core site.

    Sites in a grid cell of half the radius are all mutual neighbours, so connected components runs on cells rather
    than sites. Each cell has few edges regardless of how many sites it contains.
    """
    core_sites = core_sites.withColumn("cube", grid_cell(radius_km / 2))
    cell_edges = summarize_within_radius(
        core_sites.select(*_SITE_KEY, col("cube").alias("a")),
        core_sites.select(
            *_SITE_KEY, col("cube").alias("b"), col("cube").alias("last_cube")
        ),
        radius_km,
        {"b": F.min, "last_cube": F.max},
        conclusive=col("b") == col("last_cube"),
    )
    components = connected_components(cell_edges).withColumnRenamed("node", "cube")
    site_components = core_sites.join(components, "cube", "left").withColumn(
        "component", coalesce("component", "cube")
    )
    return add_group_aggregates(
        site_components, ["component"], cluster=F.min("lowest_id")
    ).select(*_SITE_KEY, "cluster")
