"""The warehouse of Parquet tables maintained by the load jobs.

    <root>/<table>.parquet/                 plain Parquet, so the root also serves as an input folder
    <root>/_journal/tables/<table>/         numbered entries; the latest has the highest id and any pending commit
    <root>/_journal/steps/<step>.json       commit info for each completed step
    <root>/_staging/<random>/               staged rows of a pending commit
    <root>/_retired/<random>/               archived versions of replaced files

Parquet tables cannot be updated atomically, so each commit stages its rows, records itself in the journal, and
only then swaps the files in. After a crash at any point, the table is either unchanged or can be rolled forward
from staging by `recover`. A job only deletes files it wrote itself: replaced files from earlier jobs are
archived. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from posixpath import dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    first,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from kerbflow.runtime import (
    ROWS_PER_TASK,
    run_concurrently,
    new_workspace_path,
    observe,
    get_observed_metrics,
    small_splits,
    estimate_sort_partitions,
)
from kerbflow.schemas import SOURCE_COLUMN, Table, to_ddl
from kerbflow.sources.folders import RETIRED, STAGING, Folder, ManagedFolder
from kerbflow.sources.inputs import read_table
from kerbflow.sources.journal import Journal, find_last_sequence_number

log = logging.getLogger(__name__)

CommitInfo = dict[str, Any]

# The value Spark uses in the folder name of a null partition.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The column holding each row's file path, relative to the warehouse root.
FILE_COLUMN = "_file"

# A new table is shuffled if its files would otherwise hold fewer rows than this on average.
SMALL_FILE_ROWS = 10_000


def collect_partition_values(table: Table, condition: Column | None = None) -> Column:
    """Return an aggregate that collects the distinct date partition values, or null for an unpartitioned table."""
    if table.layout is None:
        return first(lit(None).cast("array<string>"))
    partition_value = _format_partition_value(table.layout.value())
    return collect_set(
        partition_value if condition is None else when(condition, partition_value)
    )


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._writer = uuid.uuid4().hex
        self._journal = Journal(self.folder)
        # Per table, the folders and files containing only data written by this instance.
        self._own_paths: dict[str, set[str]] = {}

    @classmethod
    def copy_of(
        cls,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[Table],
        root: str | None = None,
    ) -> Warehouse:
        """Open a warehouse for writing `tables`. Missing tables are copied from the input folder or created empty.

        `root` defaults to a new folder in the shared scratch space.
        """
        warehouse = cls(spark, root or new_workspace_path(spark, "warehouse"))
        warehouse.recover(*tables)
        input_folder = Folder(spark, data_dir)

        def initialize_table(table: Table) -> None:
            input_exists = input_folder.exists(table.folder)
            initial_df = (
                read_table(spark, data_dir, table, with_source=True)
                if input_exists
                else warehouse.read(table)
            )
            warehouse.create(table, initial_df)

        run_concurrently(
            spark,
            (
                partial(initialize_table, table)
                for table in tables
                if not warehouse.has(table)
            ),
        )
        return warehouse

    def has(self, table: Table) -> bool:
        return self.folder.exists(table.folder)

    def partitions(self, table: Table) -> list[str]:
        prefix = f"{table.layout.name}="
        return [
            name.removeprefix(prefix)
            for name in self.folder.children(table.folder)
            if name.startswith(prefix)
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the declared columns, listing and scanning only `partitions` if given. A missing table reads as empty."""
        return self.read_stored(table, partitions).select(*table.columns)

    def read_stored(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include the source and partition columns. Use this for rows that will be written back."""
        return self._scan(table, _partition_paths(table, partitions)).drop(FILE_COLUMN)

    def read_located(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read_stored`, but include each row's file path in `FILE_COLUMN`."""
        return self._scan(table, _partition_paths(table, partitions))

    def read_files(self, table: Table, files: Sequence[str]) -> DataFrame:
        """Read the stored columns from `files`, given as `FILE_COLUMN` values."""
        return self._scan(table, files).select(*table.stored_columns)

    def create(self, table: Table, df: DataFrame) -> None:
        """Create a new table from `df`, skipping the shuffle if it is already well partitioned by date."""
        self.recover(table)
        if self.has(table):
            raise FileExistsError(self.folder.path(table.folder))
        with small_splits(self.spark):
            self._change(
                table,
                _repartition_if_needed(table, df),
                [table.folder],
                {"inserted": count("*")},
            )

    def append(
        self, table: Table, df: DataFrame, step: str | None = None
    ) -> CommitInfo:
        """Atomically append `df` without rewriting existing files. `step` works as in `replace`."""
        replaced_paths = [] if self.has(table) else [table.folder]
        return self._change(
            table,
            _repartition_for_write(table, df),
            replaced_paths,
            {"inserted": count("*")},
            step,
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        counts: Mapping[str, Column] | None = None,
        step: str | None = None,
        metadata: CommitInfo | None = None,
    ) -> CommitInfo:
        """Overwrite the table, or only `partitions`, with `df`, which may be derived from the same table.

        Returns `metadata` merged with the `counts` aggregates over `df`. A `step` is recorded as completed with
        that commit info if and only if the overwrite takes effect, no matter when the job is interrupted.
        """
        return self._change(
            table,
            _repartition_for_write(table, df),
            _partition_paths(table, partitions),
            counts or {},
            step,
            metadata,
        )

    def replace_files(
        self,
        table: Table,
        df: DataFrame,
        files: Sequence[str],
        counts: Mapping[str, Column],
        step: str | None = None,
        metadata: CommitInfo | None = None,
        max_rows: int | None = None,
    ) -> CommitInfo:
        """Like `replace`, for `files` (`FILE_COLUMN` values). `df` has at most `max_rows` rows, in any partition."""
        return self._change(
            table,
            _repartition_for_write(table, df, max_rows),
            files,
            counts,
            step,
            metadata,
            single_files=True,
        )

    def thin_out(
        self, table: Table, retained_df: DataFrame, partitions: Collection[str] | None
    ) -> None:
        """Like `replace`, without a shuffle, for stored rows that were only filtered and so keep their layout."""
        with small_splits(self.spark):
            self._change(table, retained_df, _partition_paths(table, partitions), {})

    def recover(self, *tables: Table) -> None:
        """Roll forward commits left pending by an interrupted job. Every job first calls this on the tables it writes."""
        for table in tables:
            state = self._journal.state(table)
            if "pending" in state:
                self._complete(table, state)
                log.warning("completed an interrupted change of %s", table.name)

    def last_id(self, table: Table) -> int:
        """Return the highest id ever stored, so that ids of deleted rows are never reused."""
        max_id = self._journal.state(table).get("last_id")
        if max_id is None and self.has(table):
            max_id = self.read(table).agg(F.max(table.primary_key)).first()[0]
        return max_id or 0

    def receipt(self, step: str) -> CommitInfo | None:
        return self.folder.read_note(f"_journal/steps/{step}.json")

    def receipts(self, step_prefix: str) -> list[CommitInfo]:
        """Return the commit info of every step named `<step_prefix>/*`."""
        folder = f"_journal/steps/{step_prefix}"
        return [
            self.folder.read_note(f"{folder}/{name}")
            for name in self.folder.children(folder)
        ]

    def unfinished_run(self, job: str) -> str:
        """Return the step name of a job's first uncommitted run, which is either the next or an interrupted one."""
        last_completed_run = find_last_sequence_number(
            lambda run_number: self.receipt(f"{job}/{run_number}") is not None
        )
        return f"{job}/{last_completed_run + 1}"

    def record(self, step: str, commit_info: CommitInfo) -> None:
        self.folder.write_note(f"_journal/steps/{step}.json", commit_info)
        log.info("%s: %s", step, commit_info)

    def once(self, step: str | None, action: Callable[[], CommitInfo]) -> CommitInfo:
        """Run `action` unless `step` has already completed, and return the step's commit info either way.

        A non-idempotent action must pass `step` to its final write. If `step` is None, the action
        always runs.
        """
        if step is None:
            return action()
        commit_info = self.receipt(step)
        if commit_info is None:
            commit_info = action()
            if self.receipt(step) is None:
                self.record(step, commit_info)
        return commit_info

    def _change(
        self,
        table: Table,
        df: DataFrame,
        replaced_paths: Sequence[str],
        counts: Mapping[str, Column],
        step: str | None = None,
        metadata: CommitInfo | None = None,
        single_files: bool = False,
    ) -> CommitInfo:
        """Stage `df`, journal the commit, and swap the staged files in for `replaced_paths` (folders or single files)."""
        self.recover(table)
        max_id = F.max(table.primary_key if table.generated_ids else lit(0))
        observed_df, observation = observe(
            df, **counts, _rows=count("*"), _last_id=max_id
        )
        staging = ManagedFolder(self.folder, STAGING)
        trash = ManagedFolder(self.folder, RETIRED)
        try:
            writer = observed_df.select(*_columns_on_disk(table)).write.option(
                "compression", "zstd"
            )
            writer.parquet(
                self.folder.path(f"{staging.name}/new"),
                partitionBy=table.layout and table.layout.name,
            )
            metrics = get_observed_metrics(observation)
        except Exception:
            staging.discard()
            raise

        commit_info = {**(metadata or {}), **{name: metrics[name] for name in counts}}
        if replaced_paths or metrics["_rows"]:
            previous_state = self._journal.state(table)
            owned_paths = (
                self._own_paths.get(table.name, set())
                if previous_state.get("writer") == self._writer
                else set()
            )
            archive = ManagedFolder(self.folder, RETIRED)
            moves = {
                path: f"{(trash if owned_paths & {path, dirname(path), table.folder} else archive).name}/{path}"
                for path in replaced_paths
                if self.folder.exists(path)
            }
            state = {
                "last_id": (
                    max(self.last_id(table), metrics["_last_id"] or 0)
                    if table.generated_ids
                    else None
                ),
                "writer": self._writer,
                "pending": {
                    "staging": staging.name,
                    "move_out": moves,
                    "step": step,
                    "receipt": commit_info,
                },
            }
            if single_files:
                written_files = (
                    f"{table.folder}/{name}"
                    for name in self.folder.data_files(f"{staging.name}/new")
                )
                self._own_paths[table.name] = owned_paths.difference(
                    replaced_paths
                ).union(written_files)
            else:
                self._own_paths[table.name] = owned_paths.union(replaced_paths)
            self._journal.save(table, state)
            self._complete(table, state)
            trash.discard()
        staging.discard()
        return commit_info

    def _complete(self, table: Table, state: dict[str, Any]) -> None:
        """Apply a pending commit from the journal. Safe to retry after an interruption at any point."""
        pending = state["pending"]
        if pending["move_out"]:
            for source, destination in pending["move_out"].items():
                self.folder.move_into(source, destination)
            self._journal.save(table, {**state, "pending": {**pending, "move_out": {}}})
        self.folder.move_into(f"{pending['staging']}/new", table.folder)
        if pending["step"] and self.receipt(pending["step"]) is None:
            self.record(pending["step"], pending["receipt"])
        self._journal.save(
            table, {key: value for key, value in state.items() if key != "pending"}
        )

    def _scan(self, table: Table, relative_paths: Sequence[str]) -> DataFrame:
        self._journal.require_whole(table)
        paths = [
            self.folder.path(path)
            for path in relative_paths
            if self.folder.exists(path)
        ]
        columns = _columns_on_disk(table)
        if not paths:
            null_columns = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in {**columns, FILE_COLUMN: "string"}.items()
            )
            return self.spark.range(0).select(*null_columns)
        folder = lit(table.folder)
        if table.layout:
            folder = concat(
                lit(f"{table.folder}/{table.layout.name}="),
                _format_partition_value(col(table.layout.name)),
            )
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", self.folder.path(table.folder)
        )
        return reader.parquet(*paths).withColumn(
            FILE_COLUMN, concat_ws("/", folder, "_metadata.file_name")
        )


def _format_partition_value(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_PARTITION))


def _partition_paths(table: Table, partitions: Collection[str] | None) -> list[str]:
    if partitions is None:
        return [table.folder]
    return [f"{table.folder}/{table.layout.name}={value}" for value in partitions]


def _columns_on_disk(table: Table) -> dict[str, str]:
    return {
        **table.stored_columns,
        **({table.layout.name: table.layout.data_type} if table.layout else {}),
    }


def _to_storage_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast `df` to the table's storage types and add the source and partition columns where needed."""
    if table.tracks_source and SOURCE_COLUMN not in df.columns:
        df = df.withColumn(SOURCE_COLUMN, lit(None))
    df = df.withColumns(
        {
            name: col(name).cast(data_type)
            for name, data_type in table.stored_columns.items()
        }
    )
    return (
        df.withColumn(table.layout.name, table.layout.value()) if table.layout else df
    )


def _repartition_for_write(
    table: Table, df: DataFrame, num_rows: int | None = None
) -> DataFrame:
    """Cast `df` to the storage schema and shuffle each table partition into few tasks, splitting oversized ones.

    Each task sorts its output, so the task count scales with `num_rows`. If that is omitted, `df` is counted.
    """
    df = _to_storage_schema(table, df)
    partition_columns = [table.layout.name] if table.layout else []
    if table.clustering:
        range_columns = (*partition_columns, *table.clustering)
        num_partitions = estimate_sort_partitions(
            df.sparkSession, df.count() if num_rows is None else num_rows
        )
        return (
            df.repartitionByRange(num_partitions, *range_columns)
            if num_partitions
            else df.repartitionByRange(*range_columns)
        )
    return df.hint("rebalance", *partition_columns)


def _repartition_if_needed(table: Table, df: DataFrame) -> DataFrame:
    """Like `_repartition_for_write`, but skip the shuffle if row counts show that `df` is already well partitioned.

    This requires no oversized tasks, at most half of the dates per task on average, and large enough output files.
    """
    if not (table.layout and table.clustering):
        return _repartition_for_write(table, df)
    task_days = df.select(
        spark_partition_id().alias("task"), table.layout.value().alias("day")
    )
    file_stats = (
        task_days.groupBy("task", "day")
        .count()
        .withColumn("held", F.sum("count").over(Window.partitionBy("task")))
    )
    num_rows, max_task_rows, num_files, worst_case_files = file_stats.agg(
        zeroifnull(F.sum("count")),
        F.max("held"),
        count("*"),
        count_distinct("task") * count_distinct("day"),
    ).first()
    if (
        num_rows
        and max_task_rows <= 4 * ROWS_PER_TASK
        and num_files <= min(worst_case_files / 2, num_rows / SMALL_FILE_ROWS)
    ):
        return _to_storage_schema(table, df).sortWithinPartitions(
            table.layout.name, *table.clustering
        )
    return _repartition_for_write(table, df, num_rows)
