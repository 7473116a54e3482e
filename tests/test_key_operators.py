"""Tests for upserts, sequential IDs, broadcast joins and constraint checks."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from kerbflow.operators.constraints import constraint_violation_reason, find_orphans
from kerbflow.operators.groups import latest_per_key
from kerbflow.operators.joins import BROADCAST_ROWS, broadcast_if_small
from kerbflow.operators.numbering import assign_sequential_ids
from kerbflow.operators.upsert import filter_matched, update_matched, filter_unmatched
from kerbflow.schemas import CITY
from tests.support import assert_same_rows, make_df, get_query_plan, to_sorted_rows

keys = st.sampled_from([None, 1, 2, 3])
values = st.sampled_from([None, "a", "A"])


@settings(max_examples=6, deadline=None, database=None)
@given(
    stored=st.lists(
        st.tuples(keys, values, st.none() | st.integers(1, 4)), max_size=12
    ),
    incoming=st.lists(
        st.tuples(keys, values, st.integers(1, 4)), unique_by=lambda row: row[0]
    ),
)
@example(
    stored=[(1, "a", None), (1, "A", 4), (None, "a", 2), (2, None, 1)],
    incoming=[(1, None, 3), (None, "a", 2), (2, None, 1)],
)
@example(stored=[(None, "a", None)], incoming=[(None, "a", 2), (3, "a", 1)])
def test_upsert_follows_unique_index_semantics(spark, stored, incoming):
    schema = "key int, value string, version int"
    stored_df = make_df(spark, schema, stored)
    incoming_df = make_df(spark, schema, incoming)
    merged_df = update_matched(stored_df, incoming_df, ["key"], ["value"], "version")
    inserted_df = filter_unmatched(
        incoming_df,
        filter_matched(stored_df, incoming_df, ["key"], "version"),
        ["key"],
        "version",
    )
    incoming_by_key = {row[0]: row for row in incoming if row[0] is not None}
    expected = []
    for key, value, version in stored:
        if key in incoming_by_key and incoming_by_key[key][2] >= (version or 0):
            expected.append(
                (
                    *incoming_by_key[key],
                    "unchanged" if incoming_by_key[key][1] == value else "changed",
                )
            )
        else:
            expected.append((key, value, version, "kept"))
    for key, value, version in incoming:
        if not any(
            key == row[0] and (key is not None or version == row[2]) for row in stored
        ):
            expected.append((key, value, version, "inserted"))
    assert_same_rows(
        merged_df.unionByName(inserted_df.withColumn("outcome", lit("inserted"))),
        expected,
    )


def test_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "key int, value string, seen int",
        [(1, "old", 1), (1, None, 2), (None, "x", 1), (None, "y", 3)],
    )
    assert to_sorted_rows(latest_per_key(df, ["key"], ["seen"])) == [
        (None, "y", 3),
        (1, None, 2),
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_do_not_depend_on_partitioning(spark, many_partitions, partitions):
    df = (
        spark.range(3000)
        .select((col("id") * 7919 % 3000).alias("n"))
        .repartition(partitions)
    )
    assert to_sorted_rows(assign_sequential_ids(df, "id", ["n"], after=2**40)) == [
        (n, 2**40 + n + 1) for n in range(3000)
    ]


@pytest.mark.parametrize(
    ("count", "strategy"),
    [(BROADCAST_ROWS, "BroadcastHashJoin"), (BROADCAST_ROWS + 1, "SortMergeJoin")],
)
def test_broadcast_respects_row_threshold(spark, no_broadcast, count, strategy):
    assert strategy in get_query_plan(
        spark.range(10).join(broadcast_if_small(spark.range(count), count), "id")
    )


def test_constraints_report_violation_reason_and_measure_length_in_characters(spark):
    cases = [
        ("\U0001d4b3" * 100, 999.9999994, None),
        (None, 1.0, "missing_value"),
        ("x" * 101, None, "too_long"),
        ("x", 999.9999995, "out_of_range"),
    ]
    df = make_df(
        spark, "city_name string, latitude double", [case[:2] for case in cases]
    )
    assert_same_rows(
        df.withColumn("reason", constraint_violation_reason(CITY, df.columns)), cases
    )


def test_find_orphans_ignores_null_foreign_keys(spark):
    child_df = make_df(spark, "code string", [("A",), ("a",), (None,)])
    parent_df = make_df(spark, "code string", [("A",)])
    assert to_sorted_rows(find_orphans(child_df, parent_df, "code")) == [("a",)]
