"""Backfill a feed one fetch date at a time, recording daily load metrics in a ledger table.

A date stays complete until new responses land for it, so an interrupted backfill resumes at the first incomplete
date. Dates with late-arriving responses are merged again; the stored source lineage prevents previously loaded rows
from being inserted twice or overwriting data from a later date.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, from_json, lit

from kerbflow.extract.responses import ARRIVALS, FORECASTS, Feed
from kerbflow.functions.times import is_on_day
from kerbflow.loads.flights import merge_arrivals
from kerbflow.loads.weather import merge_forecasts
from kerbflow.runtime import ensure_parallelism
from kerbflow.schemas import AIRPORTS, CITY, FLIGHT, WEATHER, Table
from kerbflow.sources.inputs import read_table, read_tables
from kerbflow.sources.warehouse import CommitInfo, Warehouse


def _define_ledger_table(target: Table, *count_columns: str) -> Table:
    columns = dict.fromkeys(("responses", *count_columns, "table_rows"), "bigint")
    return Table(f"{target.name}_backfill_ledger", {"run_date": "date", **columns})


WEATHER_LEDGER = _define_ledger_table(WEATHER, "inserted", "changed", "unchanged")
FLIGHT_LEDGER = _define_ledger_table(
    FLIGHT, "rejected", "inserted", "matched", "unnumbered"
)


def backfill_weather(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay landed forecasts into the weather table day by day, and return the ledger."""
    warehouse = Warehouse.copy_of(spark, data_dir, [WEATHER], output_dir)
    city = read_table(spark, data_dir, CITY)
    entries = _replay_fetch_dates(
        warehouse,
        data_dir,
        FORECASTS,
        WEATHER,
        lambda batch, step: merge_forecasts(warehouse, batch, city, step=step),
    )
    return _write_ledger(warehouse, WEATHER_LEDGER, entries)


def backfill_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay landed arrivals into the flight table day by day, and return the ledger."""
    warehouse = Warehouse.copy_of(spark, data_dir, [FLIGHT], output_dir)
    airports, city = read_tables(spark, data_dir, AIRPORTS, CITY)
    entries = _replay_fetch_dates(
        warehouse,
        data_dir,
        ARRIVALS,
        FLIGHT,
        lambda batch, step: merge_arrivals(warehouse, batch, airports, city, step),
    )
    return _write_ledger(warehouse, FLIGHT_LEDGER, entries)


def _replay_fetch_dates(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    table: Table,
    merge_batch: Callable[[DataFrame, str], CommitInfo],
) -> list[CommitInfo]:
    """Merge each fetch date in chronological order, checkpointing its ledger entry to the journal on completion."""
    responses = read_table(warehouse.spark, data_dir, feed.table)
    daily_counts = responses.groupBy(col("fetched_at").cast("date")).agg(
        count_distinct("response_id")
    )
    entries: list[CommitInfo] = []
    table_rows = None
    for run_date, num_responses in sorted(daily_counts.collect()):
        step_prefix = f"backfill/{table.name}/{run_date}"
        entry = warehouse.receipt(f"{step_prefix}/ledger/{num_responses}")
        if entry is None:
            batch = ensure_parallelism(
                responses.filter(is_on_day(col("fetched_at"), run_date)), "response_id"
            )
            needs_recount = (
                table_rows is None
                or warehouse.receipt(f"{step_prefix}/merge/{num_responses}") is not None
            )
            commit_info = merge_batch(batch, f"{step_prefix}/merge/{num_responses}")
            table_rows = (
                warehouse.read(table).count()
                if needs_recount
                else table_rows + commit_info["inserted"]
            )
            counts = _aggregate_day_counts(
                commit_info, warehouse.receipts(f"{step_prefix}/merge")
            )
            entry = {
                **counts,
                "run_date": run_date.isoformat(),
                "responses": num_responses,
                "table_rows": table_rows,
            }
            warehouse.record(f"{step_prefix}/ledger/{num_responses}", entry)
        entries.append(entry)
    return entries


def _aggregate_day_counts(
    latest_commit: CommitInfo, commits: list[CommitInfo]
) -> CommitInfo:
    """Aggregate row counts across one day's merge commits. Keys inserted that day are not also counted as changed."""
    inserted, without_key, changed = (
        sum(commit[name] for commit in commits)
        for name in ("inserted", "inserted_without_key", "changed")
    )
    matched = (latest_commit["accepted"] - latest_commit["without_key"]) - (
        inserted - without_key
    )
    return {
        "rejected": latest_commit["rejected"],
        "inserted": inserted - without_key,
        "unnumbered": without_key,
        "matched": matched,
        "changed": min(changed, matched),
        "unchanged": matched - min(changed, matched),
    }


def _write_ledger(
    warehouse: Warehouse, ledger: Table, entries: list[CommitInfo]
) -> DataFrame:
    rows = from_json(lit(json.dumps(entries)), f"array<struct<{ledger.ddl}>>")
    warehouse.replace(ledger, warehouse.spark.tvf.inline(rows))
    return warehouse.read(ledger)
