"""The command line: load CSV exports, report on or query the wide table, or run a single job."""

import argparse
import datetime as dt
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartlake.operators.nulls import NULL_LIMIT_PCT
from cartlake.plans.load.discovery import run_trusted_stage
from cartlake.plans.load.export_files import load_export_files
from cartlake.plans.load.pipeline import Zones
from cartlake.plans.reports.definitions import (
    WIDE_VIEW,
    build_all_reports,
    open_wide_table,
)
from cartlake.plans.reports.questions import query_wide_table
from cartlake.registry import Job, all_jobs
from cartlake.session import build_session


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    converters = {dt.date: dt.date.fromisoformat, int: int, float: float}
    for option in _get_job_options(job):
        parser.add_argument(
            "--" + option.name.replace("_", "-"),
            type=converters.get(option.annotation, str),
            default=option.default,
            help="default: %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    common_parser.add_argument(
        "--result", help="write the result to this new folder as Parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=100, help="rows to show (default: 100)"
    )

    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")

    load_parser = subparsers.add_parser(
        "load", parents=[common_parser], help="load CSV exports and report"
    )
    load_parser.add_argument(
        "origin_dir", help="folder with one <table>.csv per source table"
    )
    load_parser.add_argument(
        "zones_dir", help="folder for the raw zone, quarantine and trusted zone"
    )
    load_parser.add_argument(
        "--load-id", help="give the same id again to resume a load that stopped"
    )
    load_parser.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="the name of a table's export, where it is not <table>.csv",
    )

    trust_parser = subparsers.add_parser(
        "trust", parents=[common_parser], help="clean and join a CSV raw zone"
    )
    trust_parser.add_argument(
        "raw_dir", help="folder with one folder of CSV files per source table"
    )
    trust_parser.add_argument(
        "trusted_dir", help="folder whose contents the wide table replaces"
    )
    trust_parser.add_argument(
        "--null-limit-pct",
        type=float,
        default=NULL_LIMIT_PCT,
        help="remove optional columns that are at least this null (default: %(default)s)",
    )

    wide_table_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    wide_table_parser.add_argument(
        "trusted_dir", help="folder of the stored wide table"
    )
    subparsers.add_parser(
        "report", parents=[wide_table_parser], help="report on a stored wide table"
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[wide_table_parser], help="query a stored wide table"
    )
    sql_parser.add_argument("query", help="the query, in Spark SQL")
    sql_parser.add_argument(
        "--view", default=WIDE_VIEW, help="the table's name (default: %(default)s)"
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, parents=[common_parser], description=inspect.getdoc(job)
        )
        _add_job_arguments(job_parser, job)
    return parser


def _run_job(args: argparse.Namespace) -> DataFrame:
    spark = build_session(args.master)
    if args.command == "load":
        zones = Zones.under(args.zones_dir)
        file_names = dict(args.file)
        return load_export_files(
            spark, args.origin_dir, zones, file_names, args.load_id
        )
    if args.command == "trust":
        zone_dirs = args.raw_dir, args.trusted_dir
        return run_trusted_stage(spark, *zone_dirs, args.null_limit_pct)
    if args.command == "report":
        return build_all_reports(open_wide_table(spark, args.trusted_dir))
    if args.command == "sql":
        return query_wide_table(spark, args.trusted_dir, args.query, args.view)
    job = all_jobs()[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    return job(spark, args.data_dir, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {_get_job_summary(job)}")
    elif args.result:
        _run_job(args).write.parquet(args.result)
    else:
        _run_job(args).show(args.show, truncate=False)
