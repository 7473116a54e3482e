"""Test physical plan properties that cannot be verified from results on small datasets."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64
from kerbflow.functions.times import HOUR
from kerbflow.jobs import JOBS
from kerbflow.operators.groups import add_group_aggregates
from kerbflow.operators.joins import skew_join
from kerbflow.operators.temporal import nearest_join
from kerbflow.runtime import observe, get_observed_metrics, get_shared_folder
from tests.support import make_df, get_query_plan, to_sorted_rows, settings

# Lower the AQE skew thresholds so that a partition of a few megabytes is split under otherwise default Spark settings.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.mark.parametrize(
    "name",
    [
        "flatten_forecasts",
        "flatten_airports",
        "arrivals_in_window",
        "passenger_landings",
    ],
)
def test_body_is_parsed_once_and_status_filter_is_pushed_down(spark, sample_dir, name):
    plan = get_query_plan(JOBS[name](spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "EqualTo(status,200)" in plan


def test_missing_observation_times_out_instead_of_hanging(spark, monkeypatch):
    monkeypatch.setattr("kerbflow.runtime.OBSERVATION_PATIENCE", "10 milliseconds")
    df, observation = observe(spark.range(3), rows=count("*"))
    with pytest.raises(Exception, match="timed out"):
        get_observed_metrics(observation)
    df.collect()


def test_unused_columns_are_pruned(spark, sample_dir):
    plan = get_query_plan(JOBS["wet_arrival_share"](spark, sample_dir))
    assert "struct<arrival_time:timestamp_ntz,arrival_icao:string>" in plan
    assert "outlook" not in plan


def test_deduplication_joins_only_unnumbered_flights(spark, awkward_dir, no_broadcast):
    plan = get_query_plan(JOBS["dedupe_unnumbered_flights"](spark, awkward_dir))
    assert "IsNull(flight_num)" in plan and plan.index("Union") < plan.index("Join")


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(JOBS["top_origins_per_city"](spark, sample_dir)),
    )


@pytest.mark.parametrize("operator", ["group values", "nearest"])
def test_skewed_partition_is_split(spark, no_broadcast, operator):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    noon = lit("2025-03-28 12:00:00").cast("timestamp_ntz")
    df = spark.range(0, 300_000, 1, 16).withColumns(
        {"key": key, "time": noon, "payload": xxhash64("id")}
    )
    readings = spark.range(1000).select(col("id").alias("key"), noon.alias("read_at"))
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        if operator == "nearest":
            joined = nearest_join(df, readings, ["key"], "time", "read_at", HOUR)
        else:
            joined = add_group_aggregates(df, ["key"], first=F.min("id"))
        assert joined.toArrow().num_rows == 300_000
        assert "skew=true" in get_query_plan(joined)


def test_skew_join_matches_regular_join_on_null_and_mixed_type_keys(spark):
    left = make_df(spark, "key int, n int", [(1, 1), (2, 2), (None, 3)])
    right = make_df(spark, "key bigint, name string", [(1, "one"), (None, "none")])
    assert to_sorted_rows(skew_join(left, right, ["key"], "left")) == to_sorted_rows(
        left.join(right, "key", "left")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
