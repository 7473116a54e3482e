"""Utilities for shared scratch space, checkpointing and concurrent Spark actions.

Intermediate data that outlives a task is written to `spark.checkpoint.dir`, so losing an executor causes
a retry rather than data loss.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

OBSERVATION_PATIENCE = "10 minutes"

# Target number of narrow rows per sort task, and their approximate size in Parquet.
ROWS_PER_TASK = 1_000_000
SPLIT_BYTES = 8 << 20

# Per-session count of active `small_splits` contexts, and the ExitStack that restores the config when the last exits.
_skew_join_ref_counts: dict[SparkSession, tuple[int, ExitStack]] = {}
_skew_join_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="kerbflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for a job run with no output location."""
    return f"{get_shared_folder(spark)}/kerbflow/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder to avoid recomputation in repeated reads or iterative plans."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet so that the optimizer has accurate size statistics.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides. A fact table
    would then be shuffled to join a handful of keys, and iterative self-joins make the estimate itself explode.
    """
    path = new_workspace_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect small aggregate metrics in the same pass."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), get_observed_metrics(observation)


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics that are computed by the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a completed action's metrics. Raise on timeout, since Spark can drop the listener event carrying them."""
    concurrent = observation._jvm.scala.concurrent
    concurrent.Await.ready(
        observation._jo.future(),
        concurrent.duration.Duration.create(OBSERVATION_PATIENCE),
    )
    return observation.get


def ensure_parallelism(rows: DataFrame, partition_key: str) -> DataFrame:
    """Repartition `rows` if there are fewer partitions than cores. Large scans are not shuffled.

    HTML pages and JSON bodies compress so well that one small file can take minutes to parse.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, partition_key)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def estimate_sort_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return the partition count for sorting this many rows, or None if the session's shuffle partitions suffice."""
    num_partitions = -(-rows // ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {
        name: spark.conf.get(name, None)
        for name, value in settings.items()
        if spark.conf.get(name) != value
    }
    try:
        for name in original_settings:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Limit input splits to `SPLIT_BYTES` for tasks that sort their input. Contexts may overlap across threads.

    Rows are over ten times larger in memory than in Parquet, so a split of the default size needs gigabytes.
    """
    with _skew_join_lock:
        ref_count, exit_stack = _skew_join_ref_counts.get(spark, (0, ExitStack()))
        if not ref_count:
            exit_stack.enter_context(
                overriding(
                    spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}
                )
            )
        _skew_join_ref_counts[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _skew_join_lock:
            ref_count, exit_stack = _skew_join_ref_counts.pop(spark)
            if ref_count > 1:
                _skew_join_ref_counts[spark] = ref_count - 1, exit_stack
            else:
                exit_stack.close()
