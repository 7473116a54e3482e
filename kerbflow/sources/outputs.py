"""Writers for a job's reports and models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.runtime import new_workspace_path
from kerbflow.sources.folders import (
    OWNER_MARKER_FILE,
    RETIRED,
    STAGING,
    Folder,
    ManagedFolder,
)


def save_output(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    write_fn: Callable[[str], None],
) -> str:
    """Write output `name` with `write_fn` and return its path. `output_dir` defaults to the shared scratch space.

    A previous run's output is archived under `_retired` once the new output is fully written. Raises
    `FileExistsError` if the target exists without an owner marker file.
    """
    if output_dir is None:
        path = f"{new_workspace_path(spark, 'output')}/{name}"
        write_fn(path)
        return path
    folder = Folder(spark, output_dir)
    if folder.exists(name) and not folder.exists(f"{name}/{OWNER_MARKER_FILE}"):
        raise FileExistsError(f"{folder.path(name)} was not written by this job")
    staging = ManagedFolder(folder, STAGING)
    try:
        write_fn(folder.path(staging.name))
        folder.write_note(f"{staging.name}/{OWNER_MARKER_FILE}", {"output": name})
        folder.move_into(name, f"{ManagedFolder(folder, RETIRED).name}/{name}")
        folder.move_into(staging.name, name)
    finally:
        staging.discard()
    return folder.path(name)


def write_output(
    df: DataFrame, output_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` as a Parquet table via `save_output` and read it back."""
    path = save_output(
        df.sparkSession,
        output_dir,
        name,
        partial(df.write.parquet, partitionBy=partition_by),
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
