"""Equi-joins that stay parallel when a join key is heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col

BROADCAST_ROWS = 500_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    """Equi-join on `keys` with an additional `condition`, keeping only the key columns of `left`."""
    right_aliases = {key: _right_key_alias(key) for key in keys}
    key_conditions = [
        col(key) == col(right_key) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    ).drop(*right_aliases.values())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | bool = True,
) -> DataFrame:
    """Join on `keys` so that adaptive query execution (AQE) can always split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator relies
    on the join's output partitioning. Joining rows to their own group aggregates violates the first requirement,
    and grouping by the join key afterwards violates the second. A redundant predicate on an array-wrapped key
    forces dedicated shuffles for the join. A side that turns out to be small is still broadcast.
    """
    redundant_predicate = array(keys[0]) == array(_right_key_alias(keys[0]))
    return join_on(left, right, keys, redundant_predicate & condition, how)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the measured `row_count` is at most `BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def _right_key_alias(key: str) -> str:
    return f"_other_{key}"
