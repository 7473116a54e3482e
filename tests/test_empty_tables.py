"""Test that every job runs on empty tables, as on an initial run with no history or landed data."""

from __future__ import annotations

import pytest

from kerbflow.jobs import JOBS
from tests.support import write_inputs

# These jobs report on tables or columns, so they return rows even when the inputs are empty.
FIXED_ROW_COUNTS = {
    "create_schema": 25,
    "daily_run": 5,
    "check_keys": 11,
    "check_column_values": 20,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(job_results, name):
    assert job_results[name].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
