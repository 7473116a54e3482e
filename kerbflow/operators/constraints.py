"""Constraint checks that a relational database enforces on insert but Parquet does not."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length, lit, when

from kerbflow.schemas import Table


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint and the job is configured to fail on violations."""


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def any_null(columns: Sequence[str]) -> Column:
    return any_of(col(name).isNull() for name in columns)


def constraint_violation_reason(table: Table, columns: Sequence[str]) -> Column:
    """Return why a row's `columns` violate the constraints of `table`, or null if valid. Values are never truncated."""
    is_missing = any_null([name for name in columns if name in table.required])
    is_too_long = any_of(
        length(name) > table.max_lengths[name]
        for name in columns
        if name in table.max_lengths
    )
    is_out_of_range = any_of(
        _overflows(col(name), table.columns[name]) for name in columns
    )
    return (
        when(is_missing, "missing_value")
        .when(is_too_long, "too_long")
        .when(is_out_of_range, "out_of_range")
    )


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast columns to the types declared by `table`. Values that cannot be cast become null."""
    column_types = {
        name: data_type
        for name, data_type in table.columns.items()
        if name in df.columns
    }
    return df.withColumns(
        {
            name: col(name).try_cast(data_type)
            for name, data_type in column_types.items()
        }
    )


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count for each key in the `holders` column."""
    return df.groupBy(*keys).agg(count("*").alias("holders"))


def find_orphans(
    children: DataFrame, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return child rows whose non-null `foreign_key` has no matching parent."""
    return children.filter(col(foreign_key).isNotNull()).join(
        parents.select(foreign_key), foreign_key, "left_anti"
    )


def _overflows(value: Column, data_type: str) -> Column:
    if not data_type.startswith(("decimal", "int", "bigint")):
        return lit(False)
    return value.isNotNull() & value.try_cast(data_type).isNull()
