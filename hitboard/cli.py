"""The ``hitboard`` command-line interface, also used by ``python -m hitboard`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from hitboard.incremental.file_loader import FileLoader
from hitboard.plans.catalog import (
    discover_plans,
    get_plan_parameters,
    get_plan_summary,
    parse_parameters,
)
from hitboard.report_job import output_report, run_report
from hitboard.settings import (
    LOCAL_SETTINGS_PATH,
    ReportSettings,
    SettingsError,
    resolve_settings,
)
from hitboard.sinks.console import print_rows
from hitboard.sinks.replacing import replacing
from hitboard.sinks.report_files import FORMATS
from hitboard.sources.log_files import stream_lines
from hitboard.streaming.landing import FileLanding

EXIT_BAD_SETTINGS = 2

_LOCATION_HELP = "log files, folders, patterns or URIs; plain or gzip"
_STORE_HELP = "the folder of the entry table and the quarantine"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hitboard").setLevel(logging.INFO)
    try:
        options.command(options)
        return 0
    except BrokenPipeError:
        # The reader closed the pipe. Redirect stdout to avoid a second error when Python flushes it on exit.
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
        return 0
    except (SettingsError, FileExistsError) as error:
        error_message = str(error)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        error_message = f"{error.getMessageParameters()['path']} names nothing to read"
    print(f"hitboard: {error_message}", file=sys.stderr)
    return EXIT_BAD_SETTINGS


def _report(options: argparse.Namespace) -> None:
    """Report each day's most requested urls and most active visitors."""
    overrides = {
        field.name: getattr(options, field.name) for field in fields(ReportSettings)
    }
    overrides = {
        name: value for name, value in overrides.items() if value not in (None, [])
    }
    if options.settings or os.path.isfile(LOCAL_SETTINGS_PATH):
        settings = ReportSettings.from_file(
            options.settings or LOCAL_SETTINGS_PATH, **overrides
        )
    else:
        settings, _ = resolve_settings(None, **overrides)
    with _spark_session(options) as spark:
        output_report(run_report(spark, settings), settings)


def _load(options: argparse.Namespace) -> None:
    """Add the log files that are not loaded yet to an entry table, and list them."""
    with _spark_session(options) as spark:
        loader = FileLoader(spark, options.store)
        batches = loader.load(options.location, loader.next_run())
        print_rows(loader.account(batches).orderBy("file_name"))
        if options.compact:
            loader.lines.table.compact()


def _watch(options: argparse.Namespace) -> None:
    """Keep adding the log files that appear in a folder to an entry table."""
    with _spark_session(options) as spark:
        lines = stream_lines(spark, options.folder, options.bytes_per_batch)
        FileLanding(spark, options.store).start(lines, options.every).awaitTermination()


def _list(_: argparse.Namespace) -> None:
    """List the ready-made jobs with their parameters and what each is for."""
    for name, plan in discover_plans().items():
        print(name, *(f"[{parameter}]" for parameter in get_plan_parameters(plan)))
        print("   ", get_plan_summary(plan))


def _run(options: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    plan = discover_plans().get(options.job)
    if plan is None:
        raise SettingsError(
            f"there is no job {options.job!r}; 'hitboard list' names them"
        )
    parameters = parse_parameters(plan, options.parameters)
    with _spark_session(options) as spark:
        if options.output:
            with replacing(spark, options.output) as staging_path:
                plan(spark, options.data_dir, **parameters).write.parquet(staging_path)
        else:
            print_rows(plan(spark, options.data_dir, **parameters))


@contextmanager
def _spark_session(options: argparse.Namespace) -> Iterator[SparkSession]:
    """Yield the active SparkSession and leave it running, or create one and stop it on exit."""
    if active_session := SparkSession.getActiveSession():
        yield active_session
        return
    builder = SparkSession.builder.appName(options.app_name).config(
        "spark.ui.enabled", "false"
    )
    with (
        builder.master(options.master) if options.master else builder
    ).getOrCreate() as spark:
        yield spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hitboard", description="Rankings and analyses of web-server access logs."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--app-name", default="hitboard", help="the name of the Spark application"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    report = add_command("report", _report)
    report.add_argument("location", nargs="*", help=_LOCATION_HELP)
    report.add_argument(
        "--settings",
        metavar="FILE",
        help="a TOML file (default: conf/report.toml, if it exists)",
    )
    report.add_argument(
        "-n",
        type=int,
        help="the last rank (default: 5, or 10 under a settings file without n)",
    )
    report.add_argument(
        "--keep-statuses",
        type=int,
        nargs="+",
        metavar="CODE",
        help="count only these statuses",
    )
    report.add_argument(
        "--drop-statuses",
        type=int,
        nargs="+",
        metavar="CODE",
        help="leave these statuses out",
    )
    report.add_argument(
        "--output", metavar="PATH", help="write the report here instead of printing it"
    )
    report.add_argument("--output-format", choices=FORMATS, help="default: parquet")
    report.add_argument(
        "--rejects", metavar="PATH", help="add the rejected lines to this Parquet table"
    )

    load = add_command("load", _load)
    load.add_argument("location", nargs="+", help=_LOCATION_HELP)
    load.add_argument("--store", required=True, metavar="PATH", help=_STORE_HELP)
    load.add_argument(
        "--compact",
        action="store_true",
        help="afterwards, merge the small files of each day",
    )

    watch = add_command("watch", _watch)
    watch.add_argument("folder", help="the folder in which log files appear")
    watch.add_argument("--store", required=True, metavar="PATH", help=_STORE_HELP)
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; by default, catch up and stop",
    )
    watch.add_argument(
        "--bytes-per-batch",
        type=int,
        metavar="BYTES",
        help="take a backlog in batches of this size",
    )

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument("job", help="a name from 'hitboard list'")
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as n=7, drop=404,410 or max_pause=45m",
    )
    run.add_argument(
        "--output",
        metavar="PATH",
        help="write the result here as Parquet instead of printing it",
    )
    return parser
