"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.schemas import INPUT_TABLES, Table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


def march_time(day_and_time: str) -> datetime:
    """Return a datetime in March 2025, e.g. `march_time("27 10:30")`."""
    return datetime.fromisoformat(f"2025-03-{day_and_time}")


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def write_inputs(folder: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table.ddl, rows_by_table.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def read_stored_rows(data_dir: str, table: Table) -> list[tuple]:
    return query_rows(data_dir, f"FROM {table.name}")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return to_sorted_rows(run_sql(data_dir, sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results have the same rows, ignoring order. Floats may differ by `tolerance`."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ):
            raise AssertionError(
                f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
            )
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def pairwise_distances_km(
    origins: Sequence[Sequence[float]], destinations: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return pairwise great-circle distances in kilometres, computed from the angles between unit vectors."""

    def to_unit_vectors(coordinates):
        lat, lon = np.radians(np.array(coordinates, dtype=float)).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    a = to_unit_vectors(origins)[:, None]
    b = to_unit_vectors(destinations)[None]
    return 6371.0088 * np.arctan2(
        np.linalg.norm(np.cross(a, b), axis=2), (a * b).sum(axis=2)
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def data_files(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet part file under `folder` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


def _sort_key(value):
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
