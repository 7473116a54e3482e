"""Command-line interface. Run `python -m kerbflow --help` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics.flight_weather import register_flight_weather_view
from kerbflow.extract.responses import FEEDS, select_feed_responses
from kerbflow.jobs import JOBS, TOPICS, Job
from kerbflow.loads.daily import STAGES, run_stages
from kerbflow.loads.database import import_tables, merge_feeds_into
from kerbflow.quality.repairs import (
    delete_cities,
    merge_cities,
    remove_unnumbered_copies,
)
from kerbflow.schemas import (
    AIRPORTS,
    CITY_REMOVALS,
    FLIGHT,
    INPUT_TABLES,
    STORED_TABLES,
    WEATHER,
)
from kerbflow.session import build_session
from kerbflow.sources.folders import Folder
from kerbflow.sources.inputs import read_table, read_tables
from kerbflow.sources.jdbc import Database, publish, upsert_rows
from kerbflow.sources.landing import ingest_response_folders
from kerbflow.sources.warehouse import Warehouse
from kerbflow.streaming import monitoring, outlook, tables
from kerbflow.streaming.runner import Streams

PASSWORD_ENV_VAR = "KERBFLOW_DB_PASSWORD"

STREAMS = {
    "weather": tables.follow_forecasts,
    "flights": tables.follow_arrivals,
    "city_facts": tables.follow_pages,
    "arrival_weather": outlook.follow_arrival_weather,
    "arrival_windows": outlook.follow_arrival_windows,
    "rain_alerts": outlook.follow_rain_alerts,
    "feed_health": monitoring.follow_feed_health,
    "failure_bursts": monitoring.follow_failure_bursts,
}

_OPTION_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: json.loads,
    Sequence[str]: json.loads,
    date: date.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is _list_jobs:
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.command(spark or build_session(args.master), args)


def get_job_summary(job: Job) -> str:
    return job.__doc__.partition("\n")[0]


def parse_job_options(job: Job, raw_options: Sequence[str]) -> dict[str, object]:
    """Parse `name=value` pairs into keyword arguments for `job`, using its type hints."""
    type_hints = typing.get_type_hints(job)
    option_names = list(inspect.signature(job).parameters)[2:]
    parsers = {
        name: _OPTION_PARSERS[type_hints[name]]
        for name in option_names
        if type_hints[name] in _OPTION_PARSERS
    }
    options = {}
    for name, _, value in (raw_option.partition("=") for raw_option in raw_options):
        if name not in parsers:
            raise SystemExit(
                f"{job.__name__} has no option {name}; it has: {', '.join(parsers) or 'none'}"
            )
        options[name] = parsers[name](value)
    return options


def _list_jobs() -> None:
    for topic, jobs in TOPICS.items():
        print(topic)
        for job in jobs:
            print(f"  {job.__name__:<31}{get_job_summary(job)}")


def _run(spark: SparkSession, given: argparse.Namespace) -> None:
    job = JOBS[given.job]
    _output_result(
        job(spark, given.data, **parse_job_options(job, given.option)), given
    )


def _sql(spark: SparkSession, given: argparse.Namespace) -> None:
    folder = Folder(spark, given.data)
    existing_tables = [table for table in INPUT_TABLES if folder.exists(table.folder)]
    for table in existing_tables:
        read_table(spark, given.data, table).createOrReplaceTempView(table.name)
    if {FLIGHT, AIRPORTS, WEATHER} <= set(existing_tables):
        register_flight_weather_view(
            *read_tables(spark, given.data, FLIGHT, AIRPORTS, WEATHER)
        )
    _output_result(spark.sql(given.statement), given)


def _daily(spark: SparkSession, given: argparse.Namespace) -> None:
    stage_results = run_stages(
        spark, given.data, given.warehouse, given.run_id, given.stop_after, given.since
    )
    print(json.dumps(stage_results, indent=2))


def _repair(spark: SparkSession, given: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, given.data)
    results = {}
    if given.delete_cities:
        results["deleted"] = delete_cities(
            warehouse, read_table(spark, given.delete_cities, CITY_REMOVALS)
        )
    if given.merge_cities:
        results["merged"] = merge_cities(warehouse)
    if given.dedupe_flights:
        results["copies_removed"] = remove_unnumbered_copies(warehouse)
    print(json.dumps(results, indent=2))


def _stream(spark: SparkSession, given: argparse.Namespace) -> None:
    runner = Streams(
        given.data, Warehouse(spark, given.warehouse), given.interval, given.max_files
    )
    STREAMS[given.name](runner).awaitTermination()


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    responses_df = ingest_response_folders(
        spark, {feed.name: f"{given.data}/{feed.name}" for feed in FEEDS}, given.output
    )
    for feed in FEEDS if given.deliver_to else ():
        select_feed_responses(responses_df, feed).write.mode("append").parquet(
            f"{given.deliver_to}/{feed.table.folder}"
        )


def _publish(spark: SparkSession, given: argparse.Namespace) -> None:
    database = _database(given)
    table_dfs = {table: read_table(spark, given.data, table) for table in STORED_TABLES}
    if given.since is None:
        return publish(spark, database, table_dfs)
    for table, df in table_dfs.items():
        upsert_df = (
            df.filter(table.layout.value() >= given.since) if table.layout else df
        )
        upsert_rows(spark, database, table, upsert_df)


def _merge(spark: SparkSession, given: argparse.Namespace) -> None:
    batches = merge_feeds_into(spark, _database(given), given.data, given.quarantine)
    print(json.dumps({batch.table.name: batch.counts for batch in batches}, indent=2))


def _import(spark: SparkSession, given: argparse.Namespace) -> None:
    import_tables(spark, _database(given), given.data)


def _database(given: argparse.Namespace) -> Database:
    return Database(
        given.url, given.user, os.environ.get(PASSWORD_ENV_VAR), given.connections
    )


def _output_result(result_df: DataFrame, given: argparse.Namespace) -> None:
    if given.save:
        result_df.write.format(given.format).option("header", True).save(given.save)
    else:
        result_df.show(given.rows, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="City, weather and flight data for fleet planners."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    def add_command(
        name: str,
        handler,
        description: str,
        data_help: str = "the folder of input tables, or a warehouse",
    ):
        command_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        command_parser.set_defaults(command=handler)
        command_parser.add_argument("--data", required=True, help=data_help)
        return command_parser

    run_parser = add_command("run", _run, "run one job and show or save its result")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    sql_parser = add_command(
        "sql", _sql, "query the tables and the flight_weather view"
    )
    sql_parser.add_argument("statement")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument("--save", help="a new folder for the whole result")
        subparser.add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show without --save"
        )

    daily_parser = add_command(
        "daily",
        _daily,
        "run or resume the morning's loads",
        "the folder of landed fetches",
    )
    daily_parser.add_argument("--warehouse", required=True)
    daily_parser.add_argument(
        "--run-id", required=True, help="names the run, usually by its date"
    )
    daily_parser.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    daily_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="skip what was fetched before this date",
    )

    repair_parser = add_command(
        "repair", _repair, "delete or repair rows in place", "the warehouse"
    )
    repair_parser.add_argument(
        "--delete-cities",
        metavar="FOLDER",
        help="an input folder with the table city_removals",
    )
    repair_parser.add_argument(
        "--merge-cities", action="store_true", help="keep one id per city name"
    )
    repair_parser.add_argument(
        "--dedupe-flights",
        action="store_true",
        help="remove copies of flights without a number",
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a table current as fetches land",
        "the folder of landed fetches",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("--warehouse", required=True)
    stream_parser.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, take what has landed and stop",
    )
    stream_parser.add_argument("--max-files", type=int, help="the most files per batch")

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "gather JSON lines into a landing table",
        "holds one folder per feed",
    )
    ingest_parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the landing table and the torn lines",
    )
    ingest_parser.add_argument(
        "--deliver-to",
        help="also append the responses to this folder of landed fetches",
    )

    publish_parser = add_command(
        "publish", _publish, "copy the five tables to a database, ids included"
    )
    publish_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="keep the tables and upsert from this date on",
    )
    merge_parser = add_command(
        "merge",
        _merge,
        "merge the feeds into a database by natural key",
        "the folder of landed fetches",
    )
    merge_parser.add_argument(
        "--quarantine", required=True, help="the folder for what cannot be loaded"
    )
    import_parser = add_command(
        "import",
        _import,
        "take the five tables over from a database",
        "the warehouse to write",
    )
    for db_parser in (publish_parser, merge_parser, import_parser):
        db_parser.add_argument(
            "--url", required=True, help="a JDBC URL without credentials"
        )
        db_parser.add_argument(
            "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
        )
        db_parser.add_argument("--connections", type=int, default=8)
    return parser
