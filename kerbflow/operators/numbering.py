"""Table-wide sequential IDs without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from kerbflow.runtime import materialize_with_metrics

# `monotonically_increasing_id` stores the per-partition row index in this many low bits and the partition ID above.
ROW_INDEX_BITS = 33


def assign_sequential_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign consecutive IDs starting at `after + 1`, sorted by `order_by`, regardless of input partitioning.

    Rows are range-partitioned and sorted. Each partition numbers its own rows, offset by the row count of the
    preceding partitions. Range boundaries are sampled, so the partitioned data is materialized before it is read twice.
    """
    partition_id = shiftright("_mark", ROW_INDEX_BITS).cast("int")
    row_index = col("_mark") % 2**ROW_INDEX_BITS
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df, metrics = materialize_with_metrics(
        sorted_df.withColumn("_mark", monotonically_increasing_id()),
        last_range=F.max(partition_id),
    )
    # Collects one row per shuffle partition, regardless of data size. No offset depends on the last partition's size.
    partition_sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if metrics["last_range"]
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(metrics["last_range"] or 0)),
        initial=after + 1,
    )
    first_ids = from_json(lit(str(list(offsets))), "array<bigint>")
    return indexed_df.withColumn(id_column, first_ids[partition_id] + row_index).drop(
        "_mark"
    )
