"""Per-key operators. Each reduces map-side first, so a hot key's rows are never all shuffled to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from kerbflow.operators.joins import skew_join


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values. Supports streaming DataFrames."""
    struct_columns = [
        *order_by,
        *(name for name in rows.columns if name not in keys and name not in order_by),
    ]
    latest = rows.groupBy(*keys).agg(F.max(struct(*struct_columns)).alias("_latest"))
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in rows.columns)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `k` rows per key sorted by `order_by`, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def add_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join the named group aggregates onto each row, without moving a whole group to one partition as a window would.

    Rows with a null key are dropped. `rows` is read twice.
    """
    aggregated = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return skew_join(rows, aggregated, keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
