"""Accounts-receivable credit control on Apache Spark."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from duewatch.catalog import batch_jobs, streaming_jobs
from duewatch.config import CreditPolicy, ExportLayout, Settings
from duewatch.plans.books.ledger_archive import LedgerStore
from duewatch.plans.credit.credit_control import run_credit_control
from duewatch.plans.credit.export_intake import ingest_exports
from duewatch.plans.history import report_backfill
from duewatch.plans.history.report_append import MiscountError
from duewatch.plans.inputs import Inputs
from duewatch.session import build_session
from duewatch.sources.report_tables import (
    JdbcReportTable,
    ParquetReportTable,
    ReportTable,
)
from duewatch.sources.stored import DatePartitionedTable, SnapshotTable
from duewatch.streaming.runner import StreamRun

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for missing or invalid input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    try:
        settings = _settings(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("duewatch").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), settings, args)
    except (AnalysisException, FileNotFoundError, MiscountError, ValueError) as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs() -> None:
    for command, jobs in (("job", batch_jobs()), ("stream", streaming_jobs())):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_report(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    run_credit_control(
        spark,
        args.invoices,
        args.limits,
        _build_target_table(args),
        args.quarantine,
        settings,
        encoding=args.encoding,
        strict=args.strict,
        resume=args.resume,
    )
    log.info("the report for %s is complete", settings.as_of)


def _run_job(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    run = batch_jobs()[args.name].run
    if "output" in inspect.signature(run).parameters:
        result = run(spark, args.data, settings, output=args.output)
    else:
        table = SnapshotTable(spark, args.output)
        table.replace(run(spark, args.data, settings))
        result = table.read()
    result.show()


def _run_backfill(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    target = DatePartitionedTable(spark, args.output, report_backfill.DATE_COLUMN)
    inputs = Inputs(spark, args.data, settings)
    written_dates = report_backfill.backfill(inputs, target, args.dates, args.recompute)
    log.info("dates written: %s", ", ".join(map(str, written_dates)) or "none")


def _run_intake(spark: SparkSession, _settings: Settings, args: Namespace) -> None:
    log.info(
        "lines taken in: %d",
        ingest_exports(spark, args.deliveries, args.output).count(),
    )


def _archive(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    ledger = LedgerStore(spark, args.output)
    ledger.start_with(*Inputs(spark, args.data, settings).books())
    ledger.close(args.cutoff)
    ledger.control_totals().show()


def _run_stream(spark: SparkSession, settings: Settings, args: Namespace) -> None:
    inputs = Inputs(spark, args.data, settings)
    interval = timedelta(seconds=args.interval)
    stream_run = StreamRun(
        inputs, args.landing, args.output, args.catch_up, interval=interval
    )
    streaming_jobs()[args.name].start(stream_run)
    if not args.catch_up:
        spark.streams.awaitAnyTermination()


def _build_target_table(args: Namespace) -> ReportTable:
    if args.parquet:
        return ParquetReportTable(args.parquet)
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return JdbcReportTable(args.jdbc_url, args.table, properties, args.connections)


def _settings(args: Namespace) -> Settings:
    if getattr(args, "resume", False) and not args.as_of:
        raise ValueError("--resume needs the --as-of of the run that was stopped")
    if args.command == "stream" and not args.as_of:
        raise ValueError("a stream needs --as-of, the same on every start")
    arg_values = vars(args)
    return Settings(
        args.as_of or datetime.now().replace(microsecond=0),
        CreditPolicy(*(arg_values[field.name] for field in fields(CreditPolicy))),
        ExportLayout(
            *(arg_values[f"{field.name}_field"] for field in fields(ExportLayout))
        ),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="duewatch", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="show all jobs")
    common = _build_common_options()
    warehouse = ArgumentParser(add_help=False, parents=[common])
    warehouse.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument("--output", required=True, help="folder for the results")

    run = commands.add_parser(
        "run", parents=[common], help="the credit run, from text files"
    )
    run.set_defaults(handler=_run_report)
    run.add_argument(
        "--invoices", required=True, help="file or folder of unpaid invoices"
    )
    run.add_argument("--limits", required=True, help="file or folder of credit limits")
    run.add_argument(
        "--encoding", default="utf-8", help="of both exports (default: utf-8)"
    )
    run.add_argument("--quarantine", required=True, help="folder for bad lines")
    run.add_argument(
        "--strict", action="store_true", help="write nothing if any line is bad"
    )
    run.add_argument(
        "--resume", action="store_true", help="complete a run that was stopped"
    )
    target = run.add_mutually_exclusive_group(required=True)
    target.add_argument("--parquet", help="append the report to this folder")
    target.add_argument("--jdbc-url", help="append the report to this database")
    run.add_argument(
        "--table", default="credit_report", help="(default: credit_report)"
    )
    run.add_argument(
        "--jdbc-properties", type=Path, help="JSON file with user, password and so on"
    )
    run.add_argument(
        "--connections", type=int, default=8, help="to the database (default: 8)"
    )

    job = commands.add_parser("job", parents=[warehouse], help="run a batch job")
    job.set_defaults(handler=_run_job)
    job.add_argument("name", choices=batch_jobs(), metavar="name")

    backfill = commands.add_parser(
        "backfill", parents=[warehouse], help="rebuild past reports"
    )
    backfill.set_defaults(handler=_run_backfill)
    backfill.add_argument("dates", nargs="+", type=date.fromisoformat)
    backfill.add_argument(
        "--recompute", action="store_true", help="replace finished dates too"
    )

    intake = commands.add_parser(
        "intake", parents=[common], help="load delivered export files"
    )
    intake.set_defaults(handler=_run_intake)
    intake.add_argument("deliveries", help="folder with the files, at any depth")
    intake.add_argument(
        "--output", required=True, help="folder for the lines and the manifest"
    )

    archive = commands.add_parser(
        "archive", parents=[warehouse], help="close a year of the books"
    )
    archive.set_defaults(handler=_archive)
    archive.add_argument("cutoff", type=date.fromisoformat)

    stream = commands.add_parser(
        "stream", parents=[warehouse], help="start or resume a stream"
    )
    stream.set_defaults(handler=_run_stream)
    stream.add_argument("name", choices=streaming_jobs(), metavar="name")
    stream.add_argument(
        "--landing", required=True, help="folder with a subfolder for each feed"
    )
    stream.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is left to do"
    )
    stream.add_argument(
        "--interval", type=float, default=60, help="seconds a batch (default: 60)"
    )
    return parser


def _build_common_options() -> ArgumentParser:
    options = ArgumentParser(add_help=False)
    options.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options.add_argument(
        "--as-of", type=datetime.fromisoformat, help="local time (default: now)"
    )
    groups = (
        ("thresholds", CreditPolicy, ""),
        ("field positions, from 0", ExportLayout, "-field"),
    )
    for title, config_class, suffix in groups:
        group = options.add_argument_group(title)
        for field in fields(config_class):
            flag = f"--{field.name.replace('_', '-')}{suffix}"
            group.add_argument(
                flag,
                type=field.type,
                default=field.default,
                metavar="N",
                help="(%(default)s)",
            )
    return options
