"""Range-partitioned numeric tables keyed by 64-bit hashes, with bulk lookups.

There are about as many n-grams as tokens, so one Spark row per n-gram would shuffle several times the corpus size.
Instead, each task sorts its distinct keys and sends one compressed slice to each shard. A key appears once per
document block regardless of its frequency, which prevents shard skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbflow.llm.arrays import run_starts, sum_by_key
from kerbflow.llm.tasks import map_groups, materialize_to_storage

SLICE_SCHEMA = "shard long, payload binary"
MESSAGE_SCHEMA = f"block binary, {SLICE_SCHEMA}"


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of 8-byte numbers, grouping bytes by significance (byte stream split)."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        8 * sum(map(len, columns))
    )
    parts = []
    for column in columns:
        for plane in np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8).T:
            parts += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([bytes([len(columns)]), *parts, compressor.flush()])


def unpack(payload: bytes) -> np.ndarray:
    """Decompress a `pack` payload into a uint64 matrix with one row per original column."""
    planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        payload[0], 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def split_by_shard(
    num_shards: int, keys: np.ndarray, *values: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Partition sorted keys and their values into one compressed slice per shard."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
    starts = run_starts(shard_ids)
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        yield int(shard_ids[start]), _pack_slice(
            keys[start:end], *(column[start:end] for column in values)
        )


def build_summed_table(
    slices: DataFrame,
    value_type: type,
    finalize: Callable[..., np.ndarray] = np.asarray,
) -> DataFrame:
    """Sum the values in `slices` by key, apply `finalize` to the sums and materialize the result."""

    def aggregate_shard(rows):
        rows = list(rows)
        keys, *values = map(
            np.concatenate, zip(*(unpack_slice(row.payload) for row in rows))
        )
        keys, *sums = sum_by_key(keys, *(column.view(value_type) for column in values))
        yield rows[0].shard, _pack_slice(keys, finalize(*sums))

    return materialize_to_storage(
        map_groups(slices, ["shard"], aggregate_shard, SLICE_SCHEMA)
    )


def look_up(requests: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Look up each slice of requested keys in every table. Decode the output with `merge_lookup_results`."""
    num_tables = len(tables)

    def look_up_shard(rows):
        shard_tables = [np.empty((2, 0), np.uint64)] * num_tables
        for row in rows:
            keys, *values = unpack_slice(row.payload)
            if row.table < num_tables:
                shard_tables[row.table] = keys, *values
                continue
            parts = []
            for table_keys, table_values in shard_tables:
                indices = np.searchsorted(table_keys, keys)
                found = (
                    table_keys.take(indices, mode="clip") == keys
                    if len(table_keys)
                    else np.zeros(len(keys), bool)
                )
                parts += [
                    zstandard.compress(np.packbits(found), 1),
                    pack(table_values[indices[found]]),
                ]
            header = np.array([len(keys), *map(len, parts)], np.int64)
            yield row.block, row.shard, b"".join([header.tobytes(), *parts])

    combined = requests.withColumn("table", lit(num_tables))
    for index, table in enumerate(tables):
        combined = combined.unionByName(
            table.withColumn("table", lit(index)), allowMissingColumns=True
        )
    return map_groups(
        combined, ["shard"], look_up_shard, MESSAGE_SCHEMA, order=["table"]
    )


def merge_lookup_results(
    payloads: Iterable[bytes], num_tables: int, num_keys: int
) -> np.ndarray:
    """Merge one block's lookup results, given in shard order, into one row per table. Missing keys map to zero."""
    results = np.zeros((num_tables, num_keys), np.uint64)
    offset = 0
    for payload in payloads:
        header = np.frombuffer(payload, np.int64, 1 + 2 * num_tables)
        num_requested, *sizes = header.tolist()
        parts = (
            payload[start:end]
            for start, end in pairwise(accumulate(sizes, initial=header.nbytes))
        )
        for values in results[:, offset : offset + num_requested]:
            found = np.unpackbits(
                np.frombuffer(zstandard.decompress(next(parts)), np.uint8),
                count=num_requested,
            )
            values[found.view(bool)] = unpack(next(parts))[0]
        offset += num_requested
    if offset != num_keys:
        raise RuntimeError(f"asked for {num_keys} keys, and got {offset} answers")
    return results


def unpack_slice(payload: bytes) -> tuple[np.ndarray, ...]:
    key_deltas, *values = unpack(payload)
    return key_deltas.cumsum(), *values


def _pack_slice(keys: np.ndarray, *values: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)), *values)
