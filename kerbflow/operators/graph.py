"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared storage, which also collects the convergence metrics. Adjacency lists are
never collected, so a high-degree node becomes a skewed join key that Spark can split, rather than a huge row. There
is no iteration limit: every algorithm runs until convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from kerbflow.operators.groups import add_group_aggregates
from kerbflow.operators.joins import broadcast_if_small, skew_join
from kerbflow.runtime import (
    materialize,
    materialize_with_metrics,
    observe,
    get_observed_metrics,
    materialize_as_parquet,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `(a, b)` with the minimum node of its `component`.

    Isolated nodes and each component's minimum node are omitted; their label is implicitly their own id.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so a chain takes a logarithmic number of iterations and the edge list never grows.
    """
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    )
    oriented_edges = materialize_as_parquet(oriented_edges.distinct())
    changed = True
    while changed:
        min_neighbours = oriented_edges.groupBy(col("node").alias("lower")).agg(
            F.min("lower").alias("lowest")
        )
        large_star = skew_join(
            oriented_edges, min_neighbours, ["lower"], "left"
        ).select(
            "node",
            coalesce("lowest", "lower").alias("lower"),
            col("lowest").isNotNull().alias("moved"),
        )
        is_relinked = col("lower") != col("lowest")
        small_star = add_group_aggregates(
            large_star, ["node"], lowest=F.min("lower")
        ).select(
            when(is_relinked, col("lower")).otherwise(col("node")).alias("node"),
            col("lowest").alias("lower"),
            (col("moved") | is_relinked).alias("moved"),
        )
        deduplicated = small_star.groupBy("node", "lower").agg(
            F.max("moved").alias("moved")
        )
        observed, observation = observe(deduplicated, moved=count_if("moved"))
        oriented_edges = materialize_as_parquet(observed)
        changed = get_observed_metrics(observation)["moved"]
    return oriented_edges.select("node", col("lower").alias("component"))


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find shortest paths from `origins` to each reachable `node` over directed edges `(source, target, length)`.

    `origins` needs a `node` column. `legs` is the minimum hop count and `distance` the minimum total length; they
    may come from different paths. Lengths must be non-negative. Each iteration relaxes only the outgoing edges of
    nodes that improved in the previous one.
    """
    edges = materialize(edges)
    initial_distances = origins.select(
        "node",
        lit(0).alias("legs"),
        lit(0.0).alias("distance"),
        lit(True).alias("improved"),
    )
    distances, metrics = materialize_with_metrics(
        initial_distances, improved=count("*")
    )
    while metrics["improved"]:
        candidates = (
            broadcast_if_small(distances.filter("improved"), metrics["improved"])
            .join(edges, col("node") == col("source"))
            .select(
                col("target").alias("node"),
                (col("legs") + 1).alias("legs"),
                (col("distance") + col("length")).alias("distance"),
            )
        )
        prev_distances = distances.select(
            "node", "legs", "distance", col("distance").alias("before")
        )
        relaxed = (
            prev_distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(*(F.min(name).alias(name) for name in ("legs", "distance", "before")))
            .select(
                "node",
                "legs",
                "distance",
                (~col("distance").eqNullSafe(col("before"))).alias("improved"),
            )
        )
        distances, metrics = materialize_with_metrics(
            relaxed, improved=count_if("improved")
        )
    return distances.drop("improved")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over directed edges `(source, target, weight)`. Scores sum to 1.

    Every score is within the relative `tolerance` of its limit. This holds once no score changes by more than
    about `tolerance / 2` times the per-node teleport mass: the scores solve a linear system with a non-negative
    inverse, so a small residual relative to the teleport mass implies a small error relative to the scores.
    """
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = materialize(
        add_group_aggregates(edges, ["source"], outgoing=F.sum("weight")).select(
            "source", "target", transition_weight
        )
    )
    endpoints = transitions.select(
        col("source").alias("node"), lit(True).alias("departs")
    ).unionByName(
        transitions.select(col("target").alias("node"), lit(False).alias("departs"))
    )
    nodes = (
        endpoints.groupBy("node")
        .agg(F.max("departs").alias("departs"))
        .withColumn("score", lit(1.0))
    )
    propagated_mass = F.sum(when(col("departs"), damping * col("score")))
    scores, metrics = materialize_with_metrics(
        nodes, size=count("*"), travelling=propagated_mass
    )
    num_nodes = metrics["size"]
    while num_nodes:
        teleport_mass = 1 - metrics["travelling"] / num_nodes
        scored_edges = broadcast_if_small(scores, num_nodes).join(
            transitions, col("node") == col("source")
        )
        contributions = scored_edges.select(
            col("target").alias("node"), (col("score") * col("share")).alias("score")
        )
        base_scores = scores.select(
            "node",
            "departs",
            col("score").alias("before"),
            lit(teleport_mass).alias("score"),
        )
        updated_scores = (
            base_scores.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("departs").alias("departs"),
                F.max("before").alias("before"),
                F.sum("score").alias("score"),
            )
        )
        scores, metrics = materialize_with_metrics(
            updated_scores,
            travelling=propagated_mass,
            change=F.max(F.abs(col("score") - col("before"))),
        )
        if metrics["change"] <= teleport_mass * tolerance / (2 + tolerance):
            break
    return scores.select("node", (col("score") / max(num_nodes, 1)).alias("score"))
