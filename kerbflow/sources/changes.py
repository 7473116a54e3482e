"""Insert, merge and delete operations on warehouse tables. Each rewrites only the affected files or partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct

from kerbflow.operators.constraints import any_null
from kerbflow.operators.joins import BROADCAST_ROWS, broadcast_if_small, join_on
from kerbflow.operators.numbering import assign_sequential_ids
from kerbflow.operators.upsert import filter_matched, update_matched, filter_unmatched
from kerbflow.runtime import materialize_with_metrics
from kerbflow.schemas import SOURCE_COLUMN, Table
from kerbflow.sources.warehouse import (
    FILE_COLUMN,
    CommitInfo,
    Warehouse,
    collect_partition_values,
)


def insert(
    warehouse: Warehouse, table: Table, rows: DataFrame, step: str | None = None
) -> CommitInfo:
    """Append rows, assigning the next sequential ids in natural key order."""
    with_ids_df = assign_sequential_ids(
        rows, table.primary_key, table.natural_key, warehouse.last_id(table)
    )
    return warehouse.append(table, with_ids_df, step)


def add_missing(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    partitions: Collection[str] | None = None,
) -> None:
    """Idempotently append rows whose natural key is not yet in the table, using null-safe equality."""
    warehouse.recover(table)
    if warehouse.has(table):
        join_key = struct(*table.natural_key)
        existing_keys_df = warehouse.read(table, partitions).select(
            join_key.alias("_present")
        )
        rows = rows.join(existing_keys_df, join_key == col("_present"), "left_anti")
    warehouse.append(table, rows)


def merge(
    warehouse: Warehouse,
    table: Table,
    incoming_df: DataFrame,
    partitions: Collection[str] | None,
    batch_size: int,
    step: str | None = None,
    metadata: CommitInfo | None = None,
) -> CommitInfo:
    """Upsert a materialized batch of at most `batch_size` rows, unique by natural key and within `partitions`.

    Only keys in those partitions are scanned, and only files containing an incoming key are rewritten. Matched
    rows keep their ids, and new rows get sequential ids in key order. Returns commit info with row counts by outcome.
    Nothing is written for an empty batch.
    """
    counts = {
        outcome: count_if(col("outcome") == outcome)
        for outcome in ("unchanged", "changed", "inserted")
    }
    counts["inserted_without_key"] = count_if(
        (col("outcome") == "inserted") & any_null(table.natural_key)
    )
    if not batch_size:
        return {**(metadata or {}), **dict.fromkeys(counts, 0)}
    keys = table.natural_key
    version_column = SOURCE_COLUMN if table.tracks_source else None
    versioned_keys = [*keys, version_column] if version_column else keys
    incoming_df = incoming_df.select(*versioned_keys, *table.value_columns)

    matched_df = filter_matched(
        warehouse.read_located(table, partitions),
        broadcast_if_small(incoming_df, batch_size),
        keys,
        version_column,
    )
    matched_df, metrics = materialize_with_metrics(
        matched_df.select(*versioned_keys, FILE_COLUMN),
        size=F.count("*"),
        files=collect_set(FILE_COLUMN),
    )
    inserts_df = filter_unmatched(
        incoming_df,
        broadcast_if_small(matched_df, metrics["size"]),
        keys,
        version_column,
    )
    if table.generated_ids:
        inserts_df = assign_sequential_ids(
            inserts_df, table.primary_key, versioned_keys, warehouse.last_id(table)
        )

    target_df = warehouse.read_files(table, metrics["files"])
    merged_df = update_matched(
        target_df,
        broadcast_if_small(incoming_df, batch_size),
        keys,
        table.value_columns,
        version_column,
    )
    merged_df = merged_df.unionByName(inserts_df.withColumn("outcome", lit("inserted")))
    return warehouse.replace_files(
        table,
        merged_df,
        metrics["files"],
        counts,
        step,
        metadata,
        target_df.count() + batch_size,
    )


def delete(
    warehouse: Warehouse, table: Table, keys: DataFrame, among: Column | bool = True
) -> int:
    """Delete rows that match `keys` on all of its columns and return the deleted row count.

    Only rows satisfying the `among` predicate are matched, so the rest are never shuffled for the join.
    """
    key_count = keys.count()
    among = lit(among).eqNullSafe(True)
    keys = broadcast_if_small(keys, key_count)
    count, partitions = get_count_and_partitions(
        table, warehouse.read(table).filter(among).join(keys, keys.columns, "left_semi")
    )
    if count:
        target_df = warehouse.read_stored(table, partitions)
        if key_count <= BROADCAST_ROWS:
            warehouse.thin_out(
                table,
                join_on(target_df, keys, keys.columns, among, "left_anti"),
                partitions,
            )
        else:
            unmatched_df = target_df.filter(among).join(keys, keys.columns, "left_anti")
            warehouse.replace(
                table, target_df.filter(~among).unionByName(unmatched_df), partitions
            )
    return count


def get_count_and_partitions(
    table: Table, rows: DataFrame
) -> tuple[int, list[str] | None]:
    """Return the row count and, if `table` is partitioned, the partition values present in `rows`."""
    count, partitions = rows.agg(F.count("*"), collect_partition_values(table)).first()
    return count, partitions
