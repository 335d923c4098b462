"""The ``skyledger`` CLI for running any job from a shell, cron or another scheduler.

Paths are passed as arguments. URLs and credentials are read from environment variables to keep them
out of the process list; see :mod:`skyledger.settings`.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.audits.tables import check_table_integrity
from skyledger.operators.preview import preview_rows
from skyledger.plans.compaction import compact_files, inspect_compacted
from skyledger.plans.extract import EmptyExtractionError
from skyledger.plans.hourly import STAGES, HourlyJob, RetryPolicy
from skyledger.plans.lake import Lake
from skyledger.plans.load import load_staged
from skyledger.plans.maintenance import (
    TARGET_FILE_BYTES,
    compact_partitions,
    repair_tables,
)
from skyledger.plans.replay import backfill, replay
from skyledger.plans.store import stage_files
from skyledger.queries.catalog import discover_queries
from skyledger.session import build_session
from skyledger.settings import (
    DEFAULT_LOCATIONS,
    DatabaseSettings,
    MirrorSettings,
    ServiceSettings,
)
from skyledger.sinks.database import Database
from skyledger.sinks.mirror import mirror_array_files
from skyledger.sources.archive import validate_and_flatten_files, read_array_files
from skyledger.sources.staging import read_drifted_staging
from skyledger.storage.folders import Location
from skyledger.storage.lease import FolderBusyError
from skyledger.streaming.catalog import STREAMS, open_stream
from skyledger.streaming.ingest import IncrementalIngest

Arguments = argparse.Namespace
AddCommand = Callable[..., argparse.ArgumentParser]

_PATH_ARGUMENT_HELP = {
    "lake": "root folder of the archive, tables and reports",
    "files": "folder of JSON array files",
    "data_dir": "folder of the input tables",
    "target": "folder to write below",
}


class CommandError(Exception):
    """Raised for an expected full or partial command failure; logged without a traceback."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if it failed or rejected a run, otherwise 0."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log = logging.getLogger("skyledger")
    log.setLevel(logging.INFO)
    try:
        arguments.action(build_session(f"skyledger {arguments.command}"), arguments)
    except (CommandError, EmptyExtractionError, FolderBusyError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather observations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARGUMENT_HELP[path_arg])
        subparser.set_defaults(action=action)
        return subparser

    _add_hourly_commands(add_command)
    _add_archive_commands(add_command)
    _add_table_commands(add_command)
    _add_analysis_commands(add_command)
    return parser


def _add_hourly_commands(add_command: AddCommand) -> None:
    run_parser = add_command(
        "run", _run_stages, "extract, store, transform and load", "lake"
    )
    run_parser.add_argument("--retries", type=int, default=RetryPolicy.retries)
    run_parser.add_argument(
        "--retry-minutes", type=_parse_minutes, default=RetryPolicy.delay
    )
    stage_parsers = {
        name: add_command(name, _run_stages, f"only the {name} stage", "lake")
        for name in STAGES
    }
    for subparser in (run_parser, stage_parsers["extract"]):
        subparser.add_argument(
            "--locations", help="Parquet with request_key, or a key per text line"
        )
        subparser.add_argument(
            "--responses", help="recorded responses, in place of the service"
        )


def _add_archive_commands(add_command: AddCommand) -> None:
    for subparser in (
        add_command("replay", _replay, "rebuild the tables from an archive", "lake"),
        add_command(
            "backfill", _backfill, "add what the tables lack from an archive", "lake"
        ),
    ):
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--files", help="folder of JSON array files, not the lake's archive"
        )
        source_group.add_argument(
            "--compacted", action="store_true", help="read the compacted store"
        )
    ingest_parser = add_command(
        "ingest", _ingest, "load the JSON array files that are new", "lake", "files"
    )
    ingest_parser.add_argument(
        "--every-minutes", type=_parse_minutes, help="keep running, at this interval"
    )
    add_command(
        "stage-files",
        _stage_files,
        "validate and flatten JSON array files",
        "lake",
        "files",
    )
    add_command("compact", _compact, "pack JSON array files by day", "lake", "files")
    add_command(
        "mirror", _mirror, "copy JSON array files to a second store", "files", "target"
    )


def _add_table_commands(add_command: AddCommand) -> None:
    load_parser = add_command(
        "load-staged", _load_staged, "clean, check and load flat Parquet", "lake"
    )
    load_parser.add_argument(
        "--staged", help="folder of staged runs, not the output of stage-files"
    )
    add_command("export", _export, "deliver both tables to the database", "lake")
    add_command("preview", _preview, "show the newest rows of both tables", "lake")
    add_command("verify", _verify, "check the tables' keys, ids and summary", "lake")
    add_command("repair", _repair, "mend the faults that verify finds", "lake")
    merge_parser = add_command(
        "merge", _merge, "merge the small files of the readings table", "lake"
    )
    merge_parser.add_argument(
        "--file-megabytes", type=int, default=TARGET_FILE_BYTES >> 20
    )


def _add_analysis_commands(add_command: AddCommand) -> None:
    query_parser = add_command(
        "query", _query, "run a ready-made query on the input tables", "data_dir"
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    stream_parser = add_command(
        "stream", _stream, "follow an input table as it grows", "data_dir", "target"
    )
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="name", help="%(choices)s"
    )
    stream_parser.add_argument(
        "--every-minutes", type=_parse_minutes, help="keep running, at this interval"
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _run_stages(spark: SparkSession, arguments: Arguments) -> None:
    includes_extract = arguments.command in ("run", "extract")
    job = HourlyJob(
        Lake(spark, arguments.lake),
        locations=(
            _read_locations(spark, arguments.locations) if includes_extract else None
        ),
        service=(
            _resolve_service(spark, arguments.responses) if includes_extract else None
        ),
        mirror=MirrorSettings.from_environment(),
        database=DatabaseSettings.from_environment(),
    )
    if arguments.command == "run":
        outcomes = job.run(RetryPolicy(arguments.retries, arguments.retry_minutes))
    else:
        outcomes = getattr(job, arguments.command)()
    failed_run_ids = [run.run_id for run in outcomes if not run.passed]
    if failed_run_ids:
        raise CommandError(f"failed runs: {', '.join(failed_run_ids)}")


def _read_locations(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return spark.createDataFrame(
            [(key,) for key in DEFAULT_LOCATIONS], schemas.LOCATION_SCHEMA
        )
    reader = spark.read.schema(schemas.LOCATION_SCHEMA)
    if path.rstrip("/").endswith(".parquet"):
        return reader.parquet(path)
    return reader.text(path).filter(F.col("request_key") != "")


def _resolve_service(
    spark: SparkSession, responses_path: str | None
) -> ServiceSettings | DataFrame:
    if responses_path is not None:
        return spark.read.schema(schemas.RESPONSE_SCHEMA).parquet(responses_path)
    settings = ServiceSettings.from_environment()
    if settings is None:
        raise CommandError(
            "set SKYLEDGER_SERVICE_KEY to the access key of the weather service"
        )
    return settings


def _read_input_files(
    spark: SparkSession, arguments: Arguments, streaming: bool = False
) -> DataFrame:
    return read_array_files(Location(spark, arguments.files), streaming)


def _inspect_archive(lake: Lake, arguments: Arguments) -> DataFrame:
    if arguments.files:
        return validate_and_flatten_files(_read_input_files(lake.spark, arguments))
    return inspect_compacted(lake) if arguments.compacted else lake.archive.inspect()


def _replay(spark: SparkSession, arguments: Arguments) -> None:
    lake = Lake(spark, arguments.lake)
    archived = _inspect_archive(lake, arguments)
    if archived.isEmpty():
        raise CommandError("that archive is empty; the tables are left as they are")
    replay(lake, archived)


def _backfill(spark: SparkSession, arguments: Arguments) -> None:
    lake = Lake(spark, arguments.lake)
    backfill(lake, _inspect_archive(lake, arguments))


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    job = IncrementalIngest(Lake(spark, arguments.lake))
    input_stream = _read_input_files(spark, arguments, streaming=True)
    job.start(input_stream, arguments.every_minutes).awaitTermination()


def _stage_files(spark: SparkSession, arguments: Arguments) -> None:
    lake = Lake(spark, arguments.lake)
    stage_files(
        lake, _read_input_files(spark, arguments), MirrorSettings.from_environment()
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    compact_files(Lake(spark, arguments.lake), _read_input_files(spark, arguments))


def _mirror(spark: SparkSession, arguments: Arguments) -> None:
    settings = MirrorSettings(enabled=True, root=arguments.target)
    mirror_array_files(_read_input_files(spark, arguments), settings)


def _load_staged(spark: SparkSession, arguments: Arguments) -> None:
    lake = Lake(spark, arguments.lake)
    if arguments.staged:
        load_staged(lake, read_drifted_staging(Location(spark, arguments.staged)))
    else:
        load_staged(lake, lake.staged_files.read())


def _export(spark: SparkSession, arguments: Arguments) -> None:
    settings = DatabaseSettings.from_environment()
    if settings is None:
        raise CommandError("set SKYLEDGER_DB_URL")
    Database(spark, settings).export(Lake(spark, arguments.lake).tables)


def _preview(spark: SparkSession, arguments: Arguments) -> None:
    tables = Lake(spark, arguments.lake).tables
    preview_rows(tables.readings.read(), tables.summary.read()).show(25, truncate=False)


def _verify(spark: SparkSession, arguments: Arguments) -> None:
    violations = (
        check_table_integrity(Lake(spark, arguments.lake).tables)
        .filter("NOT is_sound")
        .collect()
    )
    if violations:
        raise CommandError(
            "\n".join(["the tables have faults:", *map(str, violations)])
        )


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    repair_tables(Lake(spark, arguments.lake)).groupBy("action").count().show()


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    compact_partitions(
        Lake(spark, arguments.lake).tables, arguments.file_megabytes << 20
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    result = discover_queries()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    output_dir = Location(spark, arguments.target) / arguments.name
    job, input_stream = open_stream(arguments.name, arguments.data_dir, output_dir)
    job.start(input_stream, arguments.every_minutes).awaitTermination()
    job.result().show(truncate=False)
