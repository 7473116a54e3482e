"""Time-ordered window operations that stay parallel when a key is heavily skewed.

A window partitioned by key sorts all of a key's rows in one task. These operators partition by key and time
slice instead, and propagate only one or two summary rows per slice. No task holds more than one slice of rows
or one key's slice summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from kerbflow.functions.times import time_bucket
from kerbflow.operators.joins import broadcast_if_small

# Hot key threshold: a key with at most this many rows is cheap to sort in one task.
CROWDED_ROWS = 100_000


def add_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_width: timedelta,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Add lag, lead and row number columns, computed per key.

    `previous` and `following` map output columns to expressions, and take the nearest non-null value in that
    direction. `position` names the 1-based row number column. `order_by` must start with a time column; neither
    that column nor the keys may be null. Only hot keys are sliced and summarized; other keys use a plain window,
    with the same result. `df` is read more than once, so materialize it if it is expensive to compute.
    """
    sort_key = struct(*order_by)
    slice_aggs = []
    carryover_exprs = []
    output_columns = {}
    for expressions, boundary_agg, direction in (
        (previous, max_by, asc),
        (following, min_by, desc),
    ):
        cross_slice_window = _preceding_window(
            Window.partitionBy(*keys).orderBy(direction("_slice"))
        )
        slice_window = _preceding_window(
            Window.partitionBy(*keys, "_slice").orderBy(*map(direction, order_by))
        )
        for name, value in (expressions or {}).items():
            slice_aggs.append(
                boundary_agg(value, when(value.isNotNull(), sort_key)).alias(name)
            )
            carryover_exprs.append(
                last(name, ignorenulls=True).over(cross_slice_window).alias(name)
            )
            output_columns[name] = coalesce(
                last(value, ignorenulls=True).over(slice_window), col(name)
            )
    if position:
        slice_aggs.append(count("*").alias(position))
        carryover_exprs.append(
            F.sum(position)
            .over(_preceding_window(Window.partitionBy(*keys).orderBy("_slice")))
            .alias(position)
        )
        row_number = F.row_number().over(
            Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        )
        output_columns[position] = coalesce(col(position), lit(0)) + row_number

    sliced_df = _slice_hot_keys(
        df.dropna(subset=[*keys, order_by[0]]),
        keys,
        time_bucket(col(order_by[0]), slice_width),
    )
    slice_summaries = (
        sliced_df.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*slice_aggs)
    )
    carryover_df = slice_summaries.select(*keys, "_slice", *carryover_exprs)
    return (
        sliced_df.join(carryover_df, [*keys, "_slice"], "left")
        .withColumns(output_columns)
        .drop("_slice")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: timedelta,
    slice_width: timedelta,
    aggregators: Mapping[str, Callable[[str], Column]],
    member: Column | None = None,
) -> DataFrame:
    """Merge consecutive rows that are at most `max_gap` apart into sessions.

    Rows are non-overlapping intervals from `start_column` to `end_column`. A row that fails the `member` predicate
    ends the session and is dropped. The result has the keys, each session's start and end, and each column in
    `aggregators` aggregated by its function. Functions are reapplied to their own partial results, so they must
    support re-aggregation, as `F.sum` and `F.max` do.
    """
    if max_gap > slice_width:
        raise ValueError("a gap may not be longer than a slice")
    session_aggs = [
        F.min(start_column).alias(start_column),
        F.max(end_column).alias(end_column),
        *(agg_func(name).alias(name) for name, agg_func in aggregators.items()),
    ]

    def assign_session_ids(
        intervals: DataFrame, window: WindowSpec, can_merge: Column
    ) -> DataFrame:
        continues_session = can_merge & (
            col(start_column) - lag(end_column).over(window) <= lit(max_gap)
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return intervals.withColumn(
            "_run", when(continues_session, 0).otherwise(1)
        ).withColumn("_run", F.sum("_run").over(cumulative_window))

    is_member = lit(True) if member is None else member.eqNullSafe(True)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(start_column, "_member")
    sliced_df = df.withColumns(
        {"_slice": time_bucket(col(start_column), slice_width), "_member": is_member}
    ).withColumns(
        {
            "_opens": lag(start_column).over(slice_window).isNull(),
            "_closes": lead(start_column).over(slice_window).isNull(),
        }
    )
    partial_sessions = (
        assign_session_ids(sliced_df, slice_window, lag("_member").over(slice_window))
        .filter("_member")
        .groupBy(*keys, "_slice", "_run")
        .agg(
            *session_aggs,
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
        )
    )

    # Only a partial session at a slice boundary can continue in another slice; the rest stay partitioned by slice.
    partial_sessions = partial_sessions.withColumn(
        "_slice", when(~(col("_opens") | col("_closes")), col("_slice"))
    )
    merge_window = Window.partitionBy(*keys, "_slice").orderBy(start_column)
    sessionized_df = assign_session_ids(
        partial_sessions,
        merge_window,
        col("_opens") & lag("_closes").over(merge_window),
    )
    return (
        sessionized_df.groupBy(*keys, "_slice", "_run")
        .agg(*session_aggs)
        .drop("_slice", "_run")
    )


def _slice_hot_keys(
    df: DataFrame, keys: Sequence[str], time_slice: Column
) -> DataFrame:
    """Add a `_slice` column that is `time_slice` for hot keys and null for all others."""
    hot_keys = (
        df.groupBy(*keys)
        .agg((count("*") > CROWDED_ROWS).alias("_crowded"))
        .filter("_crowded")
    )
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return df.withColumn("_slice", lit(None).cast("long"))
    flagged_df = df.join(
        broadcast_if_small(hot_keys, hot_key_count), list(keys), "left"
    )
    return flagged_df.withColumn("_slice", when(col("_crowded"), time_slice)).drop(
        "_crowded"
    )


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
