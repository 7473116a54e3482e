"""Building blocks for upserting source rows into a target table by key.

The source must have at most one row per key. As in a unique index, a key containing a null matches nothing, but
a previously merged row with such a key is recognised by its version column. Left, semi and anti joins replace a
full outer join because Spark can split their skewed partitions and avoid shuffling the target for a small batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from kerbflow.operators.constraints import any_null


def filter_matched(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Return the rows of `left` that have a match in `right`."""
    return _compare(left, right, _match_key(keys, version_column), "left_semi")


def filter_unmatched(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Return the rows of `left` that have no match in `right`."""
    return _compare(left, right, _match_key(keys, version_column), "left_anti")


def update_matched(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    version_column: str | None = None,
) -> DataFrame:
    """Overwrite `value_columns` in `target` with values from matching `source` rows, including nulls.

    The added `outcome` column is "kept" if the target row has no match or a newer version than the source row.
    Otherwise it is "changed" or "unchanged", depending on whether any value differs.
    """
    update_columns = (
        [*value_columns, version_column] if version_column else list(value_columns)
    )
    joined_df = target.join(
        source.select(*keys, struct(*update_columns).alias("_new")), list(keys), "left"
    )

    source_row = col("_new")
    should_update = source_row.isNotNull()
    if version_column:
        should_update &= col(version_column).isNull() | (
            source_row[version_column] >= col(version_column)
        )
    is_unchanged = struct(*value_columns).eqNullSafe(
        struct(*(source_row[name].alias(name) for name in value_columns))
    )
    return joined_df.withColumns(
        {
            "outcome": when(~should_update, "kept")
            .when(is_unchanged, "unchanged")
            .otherwise("changed"),
            **{
                name: when(should_update, source_row[name]).otherwise(col(name))
                for name in update_columns
            },
        }
    ).drop("_new")


def _match_key(keys: Sequence[str], version_column: str | None) -> Column:
    if version_column:
        return struct(
            *keys, when(any_null(keys), col(version_column)).alias(version_column)
        )
    return when(~any_null(keys), struct(*keys))


def _compare(
    left: DataFrame, right: DataFrame, join_key: Column, how: str
) -> DataFrame:
    return left.join(
        right.select(join_key.alias("_other")), join_key == col("_other"), how
    )
