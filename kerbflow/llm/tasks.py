"""Helpers for streaming partitions through Python workers in size-bounded Arrow batches."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.runtime import overriding, ensure_parallelism, materialize_as_parquet

Item = TypeVar("Item")

ARROW_BATCH_BYTES = 2 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS_PER_SLICE = 256


def prepare_document_scan(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Parallelize a document scan across all cores and limit Arrow batches to `ARROW_BATCH_BYTES`.

    By default a batch holds thousands of full texts, and both the JVM and the Python worker keep off-heap copies.
    Spark reads the limit at execution time, so it must stay set on the session. A user-configured limit is preserved.
    """
    conf = docs.sparkSession.conf
    conf.set(
        ARROW_BATCH_BYTES_CONF, conf.get(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))
    )
    return ensure_parallelism(docs, id_column)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select each document's `id` and `text`, replacing null text with an empty string."""
    text = coalesce(col(text_column).cast("string"), lit(""))
    return docs.select(col(id_column).cast("long").alias("id"), text.alias("text"))


def materialize_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and clean up its shuffle files immediately.

    Spark otherwise keeps shuffle files until the next garbage collection, so disk usage would grow with each step.
    """
    with overriding(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_as_parquet(df)


def ensure_stable_partitions(df: DataFrame) -> DataFrame:
    """Materialize adaptive (AQE) plans so partitioning is the same on every read. Plain scans are already stable."""
    is_adaptive = (
        df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
    )
    return materialize_to_storage(df) if is_adaptive else df


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[Any]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Apply `transform` to each partition. It receives named tuples and yields tuples matching the `ddl` schema."""
    column_names = df.columns
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_type = namedtuple("Row", column_names)
        rows = (
            row
            for batch in iter_releasing_memory(batches)
            for row in map(row_type, *map(values_of, batch.columns))
        )
        for results in chunk_by_weight(
            transform(rows), _estimate_row_bytes, ARROW_BATCH_BYTES
        ):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), arrow_schema)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Iterator[Any]], Iterable[tuple]],
    ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like `map_rows`, but group by `keys` and apply `transform` to each group's rows, sorted by `order`.

    Unlike `applyInArrow`, many small groups share one batch, and a large group need not fit in memory.
    """
    get_key = attrgetter(*keys)

    def process_groups(rows: Iterator[Any]) -> Iterator[tuple]:
        for _, group in groupby(rows, get_key):
            yield from transform(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order), process_groups, ddl
    )


def iter_releasing_memory(batches: Iterable[Item]) -> Iterator[Item]:
    """Release unused memory to the OS before yielding each batch.

    Workers are reused, and Arrow and NumPy each retain freed memory, so peak usage would accumulate across stages.
    """
    for batch in batches:
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        yield batch


def values_of(column: pa.Array) -> Iterator[Any]:
    """Yield the values of an Arrow column, converting one slice at a time. List values become NumPy arrays."""
    for start in range(0, len(column), ROWS_PER_SLICE):
        values = column.slice(start, ROWS_PER_SLICE)
        yield from (
            values.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else values.to_pylist()
        )


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Split `items` into consecutive chunks, yielding each once its total weight reaches or exceeds `limit`."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight_fn(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def _estimate_row_bytes(row: tuple) -> int:
    return 32 * len(row) + sum(
        memoryview(value).nbytes
        for value in row
        if isinstance(value, (bytes, np.ndarray))
    )
