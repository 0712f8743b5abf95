"""Load, validate and analyse flight on-time records.

The fact table is configured through environment variables: FACT_TABLE_PATH for Parquet, or
DB_URL (or DB_HOST, DB_PORT and DB_NAME) with DB_USER, DB_PASSWORD, DB_TABLE and DB_CONNECTIONS for
a database.
"""

from __future__ import annotations

import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.analytics import queries as analytics_queries
from flightlens.analytics.profiles import build_chart_series
from flightlens.database import Database
from flightlens.models import air_time, delay_risk
from flightlens.models import queries as model_queries
from flightlens.operators import queries as cleaning_queries
from flightlens.plans import (
    archive_load,
    draining,
    exploration,
    fact_table,
    staged_load,
)
from flightlens.plans import queries as load_queries
from flightlens.plans.star_schema import DatabaseSchema, StarSchema, read_candidates
from flightlens.quality import layouts
from flightlens.quality import queries as quality_queries
from flightlens.session import build_session
from flightlens.sinks.csv_chunks import write_chunks
from flightlens.sinks.parquet_table import ParquetTable
from flightlens.sources import csv_files
from flightlens.sources import queries as source_queries
from flightlens.sources.listing import list_files, build_manifest
from flightlens.sources.tables import read_extracts
from flightlens.streaming import queries as streaming_queries
from flightlens.streaming.ingest import ingest_arriving_files
from flightlens.streaming.runner import StreamRun

Command = Callable[[SparkSession, Namespace], DataFrame]

_QUERY_MODULES = (
    source_queries,
    cleaning_queries,
    quality_queries,
    load_queries,
    analytics_queries,
    streaming_queries,
    model_queries,
)

_MODELS = {
    "delay-risk": (delay_risk.train_and_score, delay_risk.DelayRiskModel.load),
    "air-time": (air_time.train_and_score, air_time.AirTimeModel.load),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result or write it as Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in get_named_queries().items():
            print(f"{name:30}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightlens").setLevel(logging.INFO)
    result_df = options.command(build_session(), options)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def _load_archives(spark: SparkSession, options: Namespace) -> DataFrame:
    """Clean the flights in new ZIP archives and append them to the fact table."""
    table = fact_table.configured_facts(spark)
    return _sort_errors_first(
        archive_load.load_archives(options.root, table, options.pattern)
    )


def _load_staged(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append new staged CSV files, dropping only exact duplicate records."""
    table = fact_table.configured_facts(spark)
    return _sort_errors_first(
        staged_load.load_staged_files(options.root, table, options.pattern)
    )


def _stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract the CSV files from new ZIP archives into ROOT/staging."""
    staging_dirs = (f"{options.root}/staging", f"{options.root}/staging_log")
    return _sort_errors_first(
        archive_load.stage_members(spark, options.root, *staging_dirs, options.pattern)
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest staged CSV files as they arrive, with exactly-once semantics."""
    table = fact_table.configured_facts(spark)
    run_config = StreamRun(options.checkpoint, options.interval)
    ingest_arriving_files(
        options.root,
        table,
        run_config,
        pattern=options.pattern,
        files_per_batch=options.files_per_batch,
    ).awaitTermination()
    return _sort_errors_first(table.receipts(staged_load.FILE_STATUS_SCHEMA))


def _drain(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load pending archives and staged files, then move each to a completed or error folder."""
    table = fact_table.configured_facts(spark)
    return _sort_errors_first(draining.drain(table, options.root, options.staging_root))


def _load_schema(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load areas, airports, carriers, flights and traffic into the star schema, with their keys."""
    if options.folder:
        schema = StarSchema(spark, options.folder)
    else:
        schema = DatabaseSchema(spark, Database.from_environment())
    load_id = options.load_id or options.data_dir
    return schema.load(read_candidates(spark, options.data_dir), load_id)


def _extend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append flight extracts in place to a month-partitioned Parquet table written by any tool."""
    return fact_table.extend_folder(
        read_extracts(spark, options.data_dir), options.folder
    )


def _peek(spark: SparkSession, options: Namespace) -> DataFrame:
    """Preview a CSV file with an inferred schema and trimmed column names."""
    return csv_files.read_csv_inferred(spark, options.path)


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the average delay per cause by distance and by departure hour."""
    table = fact_table.configured_facts(spark)
    if options.load:
        series_df = archive_load.load_and_report(options.load, table)
    else:
        series_df = build_chart_series(table.read())
    return series_df.orderBy("analysis", "cause", F.asc_nulls_last("group_key"))


def _explore(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save one month's raw files as a table for ad hoc SQL, and move them to ROOT/done."""
    pattern = exploration.month_pattern(*options.month)
    return exploration.explore(
        spark, options.root, pattern, options.table_path, options.table
    )


def _files(spark: SparkSession, options: Namespace) -> DataFrame:
    """List pending files with their name, size and modification time."""
    return build_manifest(
        list_files(spark, options.root, options.pattern), options.extensions
    )


def _inspect(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the header layouts, column types or ragged records of CSV files."""
    listing = list_files(spark, options.root, options.pattern)
    if options.check == "layouts":
        return layouts.header_layouts(csv_files.read_headers(listing))
    check = (
        layouts.inferred_types if options.check == "types" else layouts.ragged_records
    )
    return check(csv_files.read_blocks(listing))


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the fact table as headerless CSV chunks for a bulk loader."""
    return write_chunks(
        fact_table.configured_facts(spark).read(), options.folder, options.chunks
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compact and deduplicate a Parquet fact table, or one month of it."""
    table = fact_table.configured_facts(spark)
    if not isinstance(table, ParquetTable):
        raise SystemExit(
            "Only a Parquet fact table can be compacted; set FACT_TABLE_PATH"
        )
    return fact_table.compact(table.read(), table, options.month)


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a model on the fact table, save it, and test it on flights from the cutoff onward."""
    train_and_score, _ = _MODELS[options.model]
    flights_df = fact_table.configured_facts(spark).read()
    return train_and_score(flights_df, options.cutoff, options.folder)


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score scheduled flights with a saved model, without retraining."""
    _, load_model = _MODELS[options.model]
    return load_model(spark, options.folder).score(spark.read.parquet(options.schedule))


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    return get_named_queries()[options.name](spark, options.data_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "flightlens", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, pattern: str | None = None
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        sub.set_defaults(command=command)
        if pattern:
            sub.add_argument("root", help="the landing folder")
            sub.add_argument(
                "--pattern", default=pattern, help="files below it (%(default)s)"
            )
        sub.add_argument(
            "--output", metavar="FOLDER", help="write the result as Parquet"
        )
        sub.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="or print this many"
        )
        return sub

    add_command("load-archives", _load_archives, archive_load.FLIGHT_ARCHIVES_GLOB)
    add_command("stage", _stage, archive_load.ALL_ARCHIVES_GLOB)
    add_command("load-staged", _load_staged, staged_load.STAGED_FILES_GLOB)

    sub = add_command("ingest", _ingest, staged_load.INCOMING_FILES_GLOB)
    sub.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    sub.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    sub.add_argument("--files-per-batch", type=int, default=staged_load.FILES_PER_BATCH)

    sub = add_command("drain", _drain)
    sub.add_argument("root", help="the landing folder, which holds input/")
    sub.add_argument(
        "--staging-root", help="the folder that holds staging/, if it is another"
    )

    sub = add_command("load-schema", _load_schema)
    sub.add_argument("data_dir", help="folder that holds <table>.parquet")
    sub.add_argument(
        "--folder", help="keep the tables as Parquet here instead of in the database"
    )
    sub.add_argument(
        "--load-id", help="names this delivery, which loads once (DATA_DIR)"
    )

    sub = add_command("extend", _extend)
    sub.add_argument("data_dir", help="folder that holds flight_extracts.parquet")
    sub.add_argument("folder", help="the Parquet fact table, divided by year and month")

    add_command("peek", _peek).add_argument(
        "path", help="a CSV file, or a pattern for files of one layout"
    )

    sub = add_command("report", _report)
    sub.add_argument(
        "--load", metavar="ROOT", help="first load this landing folder's new archives"
    )

    sub = add_command("explore", _explore)
    sub.add_argument("root", help="the landing folder, which holds data/YYYY_MM")
    sub.add_argument("month", type=_year_and_month, help="YYYY-MM")
    sub.add_argument("table_path", help="folder for the table")
    sub.add_argument("--table", default="flight_data", help="its name (%(default)s)")

    add_command("files", _files, "**").add_argument(
        "--extensions", nargs="+", default=["csv"]
    )
    add_command("inspect", _inspect, "**.csv").add_argument(
        "check", choices=["layouts", "types", "ragged"]
    )

    sub = add_command("export", _export)
    sub.add_argument("folder", help="where the chunks go")
    sub.add_argument("--chunks", type=int, help="how many to write (twice the cores)")

    add_command("compact", _compact).add_argument(
        "--month", type=_year_and_month, help="YYYY-MM"
    )

    sub = add_command("train", _train)
    sub.add_argument("model", choices=_MODELS)
    sub.add_argument("folder", help="a new folder for the model")
    sub.add_argument(
        "cutoff", type=datetime.date.fromisoformat, help="first held-out day"
    )

    sub = add_command("score", _score)
    sub.add_argument("model", choices=_MODELS)
    sub.add_argument("folder", help="where the model is stored")
    sub.add_argument("schedule", help="Parquet with the fact table's schedule columns")

    sub = add_command("run", _run)
    sub.add_argument(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="see the command 'list'",
    )
    sub.add_argument("data_dir", help="folder that holds <table>.parquet")

    subparsers.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _year_and_month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _sort_errors_first(status_df: DataFrame) -> DataFrame:
    return status_df.orderBy(F.col("status") != "error", status_df.columns[0])
