"""Stream files from a landing directory into the warehouse, and replay historical data through streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from kerbflow.runtime import (
    run_concurrently,
    materialize_with_metrics,
    new_workspace_path,
    ensure_parallelism,
)
from kerbflow.schemas import Table
from kerbflow.sources.changes import merge
from kerbflow.sources.inputs import read_table
from kerbflow.sources.warehouse import CommitInfo, Warehouse, collect_partition_values

REPLAY_BATCHES = 3

# State grows unbounded without a watermark, so store it on disk in RocksDB instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Streams:
    """Runs streaming jobs with a shared source, sink and trigger configuration.

    Fetches land as Parquet files in `<landing_dir>/<table>.parquet/`. Without a trigger `interval`, such as
    '5 minutes', a job processes the available files and stops; the next run resumes from its checkpoint. Cities
    and airports are read from `lookup_dir` if it is set, otherwise from the warehouse.
    """

    landing_dir: str
    warehouse: Warehouse
    interval: str | None = None
    max_files_per_batch: int | None = None
    lookup_dir: str | None = None

    def stored(self, table: Table) -> DataFrame:
        """Read the current snapshot of a lookup table."""
        if self.lookup_dir:
            return read_table(self.warehouse.spark, self.lookup_dir, table)
        return self.warehouse.read(table)

    def read(self, table: Table) -> DataFrame:
        reader = self.warehouse.spark.readStream.schema(table.ddl)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(f"{self.landing_dir}/{table.folder}")

    def start(
        self,
        table: Table,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that writes to `table` via `sink`. The last micro-batch may be redelivered after a restart."""
        self.warehouse.recover(table)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(sink)
        )
        with _temporary_conf_defaults(self.warehouse.spark, STATE_STORE_SETTINGS):
            return writer.option(
                "checkpointLocation",
                self.warehouse.folder.path(f"_checkpoints/{table.name}"),
            ).start()

    def keep(self, table: Table, aggregate_df: DataFrame) -> StreamingQuery:
        """Materialize a streaming aggregate in `table`, upserting only the groups changed by each micro-batch."""

        def upsert_changes(batch_df: DataFrame, _: int) -> None:
            changes_df, metrics = materialize_with_metrics(
                batch_df, size=count("*"), partitions=collect_partition_values(table)
            )
            merge(
                self.warehouse,
                table,
                changes_df,
                metrics["partitions"],
                metrics["size"],
            )

        return self.start(table, aggregate_df, upsert_changes, "update")

    def accumulate(
        self,
        table: Table,
        events_df: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
        merge_summary: Callable[[DataFrame, list[str], str], CommitInfo],
    ) -> StreamingQuery:
        """Add each micro-batch of `events_df` to the totals in `table` exactly once.

        `summarize` aggregates a batch into rows of the table. `merge_summary` receives those rows, their partitions
        and an idempotency key based on the batch ID. It must pass the key to its write so replayed batches are skipped.
        """

        def add_batch(batch_df: DataFrame, batch_id: int) -> None:
            summary_df, metrics = materialize_with_metrics(
                summarize(batch_df), partitions=collect_partition_values(table)
            )
            if metrics["partitions"]:
                # The query ID is stored in the checkpoint, so a stream with a new checkpoint gets distinct keys.
                query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                )
                step_key = f"{table.name}/{query_id}/{batch_id}"
                self.warehouse.once(
                    step_key,
                    partial(merge_summary, summary_df, metrics["partitions"], step_key),
                )

        return self.start(table, events_df, add_batch)


def replay(
    spark: SparkSession,
    data_dir: str,
    source_tables: Sequence[Table],
    job: Callable[[Streams], StreamingQuery],
    stored: Sequence[Table] = (),
) -> Warehouse:
    """Rebuild a job's tables from the fetch history in `data_dir`, in a new warehouse seeded with `stored`.

    Fetches are replayed in batches ordered by ID, which matches their original ingestion order. The job is
    restarted for each batch and resumes from its checkpoint, as it would under a scheduler.
    """
    landing_dir = new_workspace_path(spark, "landing")
    batches = {
        table: _split_by_id_range(read_table(spark, data_dir, table), table.primary_key)
        for table in source_tables
    }

    def make_write_tasks(batch_index: int) -> list[Callable[[], None]]:
        return [
            partial(_write_to_landing, batches[table][batch_index], table, landing_dir)
            for table in source_tables
        ]

    warehouse, *_ = run_concurrently(
        spark,
        [partial(Warehouse.copy_of, spark, data_dir, stored), *make_write_tasks(0)],
    )
    runner = Streams(landing_dir, warehouse, lookup_dir=data_dir)
    job(runner).awaitTermination()
    for batch_index in range(1, REPLAY_BATCHES):
        run_concurrently(spark, make_write_tasks(batch_index))
        job(runner).awaitTermination()
    return warehouse


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset session config keys, so that a query can copy them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _split_by_id_range(fetches: DataFrame, id_column: str) -> list[DataFrame]:
    """Split `fetches` into `REPLAY_BATCHES` equal-width ID ranges."""
    min_id, max_id = (
        bound or 0 for bound in fetches.agg(F.min(id_column), F.max(id_column)).first()
    )
    upper_bounds = [
        min_id + (max_id - min_id) * i // REPLAY_BATCHES
        for i in range(1, REPLAY_BATCHES + 1)
    ]
    lower_filters = [lit(True), *(col(id_column) > end for end in upper_bounds)]
    return [
        fetches.filter(lower_filter & (col(id_column) <= end))
        for lower_filter, end in zip(lower_filters, upper_bounds)
    ]


def _write_to_landing(fetches: DataFrame, table: Table, landing_dir: str) -> None:
    ensure_parallelism(fetches, table.primary_key).write.mode("append").parquet(
        f"{landing_dir}/{table.folder}"
    )
