"""Temporal joins: band, nearest, bracket and as-of.

A naive range join compares each event with its key's entire history. Here each reading is first converted to a
validity interval, and the join runs on the key and a time slot. Each event is compared with only one or two
readings, and a hot key is spread across all time slots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from kerbflow.functions.times import DAY, MINUTE, TICK, epoch_micros
from kerbflow.operators.joins import join_on
from kerbflow.operators.sequences import add_lag_lead

# Bucket width in microseconds. Adjacent readings are looked up per bucket, not across the key's entire history.
_BUCKET_TICKS = 2 * DAY // TICK

# Shifts the epoch to well before year 1, so that ticks are positive and 0 can represent a null timestamp.
_EPOCH_OFFSET_TICKS = 800_000 * DAY // TICK


def band_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each event to every reading with the same key within `tolerance`, inclusive at both ends."""
    tolerance_ticks = tolerance // TICK
    reading_ticks = col("_read")
    intervals = _add_reading_ticks(readings, reading_time).withColumns(
        {
            "_from": reading_ticks - tolerance_ticks,
            "_to": reading_ticks + tolerance_ticks,
        }
    )
    # Adjacent bands share endpoints, so they cannot align with slots. Wider slots keep most bands in a single slot.
    return _interval_join(
        events,
        intervals,
        keys,
        event_time,
        8 * tolerance_ticks,
        tolerance_ticks,
        "inner",
    ).drop("_read", "_at")


def nearest_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Left-join each event to the nearest reading with the same key within `tolerance`. Ties go to the earlier one.

    Readings with the same key and timestamp are deduplicated, keeping the first in `tiebreakers` order.
    """
    tolerance_ticks = tolerance // TICK
    reading_ticks = col("_read")
    bucketed_df, window = _bucket_readings(
        _add_reading_ticks(readings, reading_time), keys, tolerance_ticks, tiebreakers
    )
    start = greatest(
        reading_ticks - tolerance_ticks,
        _integer_divide(lag(reading_ticks).over(window) + reading_ticks, 2) + 1,
    )
    end = least(
        reading_ticks + tolerance_ticks,
        _integer_divide(reading_ticks + lead(reading_ticks).over(window), 2),
    )
    intervals = _clip_to_bucket(bucketed_df, start, end).drop("_read")
    return _interval_join(
        events,
        intervals,
        keys,
        event_time,
        2 * tolerance_ticks,
        tolerance_ticks + 1,
        "left",
    ).drop("_at")


def bracket_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    event_time: str,
    reading_time: str,
    tolerance: timedelta,
    tiebreakers: Sequence[Column] = (),
) -> DataFrame:
    """Add the readings `before` and `after` each event as structs, plus the interpolation fraction `progress`.

    A reading at exactly the event time is used for both. Events without both readings within `tolerance` are dropped.
    """
    tolerance_ticks = tolerance // TICK
    event_ticks = col("_at")
    start = col("_read")
    end = col("_next")
    bucketed_df, window = _bucket_readings(
        _add_reading_ticks(readings, reading_time), keys, tolerance_ticks, tiebreakers
    )
    value_columns = [name for name in readings.columns if name not in keys]
    lead_columns = {f"_next_{name}": lead(name).over(window) for name in value_columns}
    reading_pairs = bucketed_df.withColumns(
        {"_next": lead(start).over(window), **lead_columns}
    )
    intervals = _clip_to_bucket(
        reading_pairs, start, least(start + tolerance_ticks, end - 1)
    )
    joined_df = _interval_join(
        events, intervals, keys, event_time, tolerance_ticks, 0, "inner"
    ).filter((event_ticks == start) | (end - event_ticks <= tolerance_ticks))
    after_fields = (
        when(event_ticks == start, col(name))
        .otherwise(col(f"_next_{name}"))
        .alias(name)
        for name in value_columns
    )
    return joined_df.select(
        *events.columns,
        struct(*value_columns).alias("before"),
        struct(*after_fields).alias("after"),
        when(event_ticks == start, 0.0)
        .otherwise((event_ticks - start) / (end - start))
        .alias("progress"),
    )


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreakers: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add the latest reading with the same key at or before each event, as a struct named `output_column`.

    The lookback is unbounded. Distinct event times are unioned with the readings and sorted, so the work stays
    linear even when both sides are skewed on the same key. `events` is read twice.
    """
    reading_struct = struct(*(name for name in readings.columns if name not in keys))
    tagged_readings = readings.select(
        *keys,
        time_column,
        *tiebreakers,
        lit(False).alias("_asks"),
        reading_struct.alias("_reading"),
    )
    event_times = events.select(*keys, time_column, lit(True).alias("_asks")).distinct()
    timeline = tagged_readings.unionByName(event_times, allowMissingColumns=True)
    forward_filled_df = add_lag_lead(
        timeline,
        keys,
        [time_column, "_asks", *tiebreakers],
        MINUTE,
        previous={output_column: col("_reading")},
    )
    return events.join(
        forward_filled_df.filter("_asks").select(*keys, time_column, output_column),
        [*keys, time_column],
        "left",
    )


def _to_ticks(time_column: str) -> Column:
    """Convert a timestamp column to ticks, mapping null to 0.

    The result is non-nullable, which also stops Spark from evaluating it a second time for a null check.
    """
    return coalesce(epoch_micros(col(time_column)) + _EPOCH_OFFSET_TICKS, lit(0))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _add_reading_ticks(readings: DataFrame, time_column: str) -> DataFrame:
    return readings.filter(col(time_column).isNotNull()).withColumn(
        "_read", _to_ticks(time_column)
    )


def _bucket_readings(
    readings: DataFrame,
    keys: Sequence[str],
    tolerance_ticks: int,
    tiebreakers: Sequence[Column],
) -> tuple[DataFrame, WindowSpec]:
    """Explode readings into every time bucket within the tolerance, and deduplicate by key, bucket and timestamp.

    Return the bucketed readings and the window that orders them.
    """
    reading_ticks = col("_read")
    window = Window.partitionBy(*keys, "_stretch").orderBy(reading_ticks, *tiebreakers)
    deduplicated_df = (
        readings.withColumn(
            "_stretch",
            explode(
                sequence(
                    _integer_divide(reading_ticks - tolerance_ticks, _BUCKET_TICKS),
                    _integer_divide(reading_ticks + tolerance_ticks, _BUCKET_TICKS),
                )
            ),
        )
        .withColumn(
            "_repeat", lag(reading_ticks).over(window).eqNullSafe(reading_ticks)
        )
        .filter(~col("_repeat"))
        .drop("_repeat")
    )
    return deduplicated_df, window


def _clip_to_bucket(bucketed_df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip intervals to their time bucket, so that copies of a reading in different buckets never overlap."""
    bucket_start = col("_stretch") * _BUCKET_TICKS
    intervals = bucketed_df.withColumns(
        {
            "_from": greatest(start, bucket_start),
            "_to": least(end, bucket_start + _BUCKET_TICKS - 1),
        }
    )
    return intervals.filter(col("_from") <= col("_to")).drop("_stretch")


def _interval_join(
    events: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    event_time: str,
    slot_width: int,
    slot_offset: int,
    how: str,
) -> DataFrame:
    """Join each event to the intervals [`_from`, `_to`] that contain its time, which is added in ticks as `_at`.

    Slots are `slot_width` ticks wide, start `slot_offset` ticks after midnight, and should align with typical intervals.
    """
    first_slot, last_slot, event_slot = (
        _integer_divide(col(name) - slot_offset, slot_width)
        for name in ("_from", "_to", "_at")
    )
    left = events.withColumn("_at", _to_ticks(event_time)).withColumn(
        "_slot", event_slot
    )
    # Force a sort-merge join: this side grows with the history, and Spark underestimates it from compressed file sizes.
    right = intervals.withColumn(
        "_slot", explode(sequence(first_slot, last_slot))
    ).hint("merge")
    in_interval = col("_at").between(col("_from"), col("_to"))
    return join_on(left, right, [*keys, "_slot"], in_interval, how).drop(
        "_slot", "_from", "_to"
    )
