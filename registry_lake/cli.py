"""Command-line interface for the monthly load, reports, table maintenance and named jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from typing import get_args

from pyspark.sql import SparkSession

from registry_lake.jobs import JOBS
from registry_lake.lake import Lake, Run
from registry_lake.operators.changes import SchemaMismatch
from registry_lake.plans.bronze import InvalidShards, NoSnapshotAvailable, OnError
from registry_lake.plans.housekeeping import expire_old_versions
from registry_lake.plans.monthly import Stage, refresh
from registry_lake.registry import (
    ACTIVE,
    ESTABLISHMENTS,
    MUNICIPALITIES,
    REGISTRY,
    TAX_REGIMES,
)
from registry_lake.reports.offices import DEFAULT_CITY, count_offices
from registry_lake.reports.stored import MONTHLY_REPORTS, REPORTS, publish_reports
from registry_lake.session import session_builder
from registry_lake.sources.tables import MissingTableError, Table, UnreadableTableError

log = logging.getLogger(__name__)

SPECS = {spec.name: spec for spec in (*REGISTRY, TAX_REGIMES)}

# These errors have self-explanatory messages, so they are logged without a traceback.
USER_ERRORS = (
    InvalidShards,
    MissingTableError,
    NoSnapshotAvailable,
    SchemaMismatch,
    UnreadableTableError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command is _run and options.lake and not _requires_lake_dir(options.job):
        parser.error(f"{options.job} stores no tables; use --output to keep its result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("registry_lake").setLevel(logging.INFO)
    try:
        options.command(options)
    except USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    """Load a month's archives through bronze, silver and change labels into gold."""
    summary = refresh(
        _get_spark(),
        options.landing,
        options.lake,
        options.month,
        run_time=options.run_time,
        specs=[
            replace(SPECS[name], gold_buckets=options.gold_buckets)
            for name in options.tables
        ],
        on_error=options.on_error,
        silver_files=options.silver_files,
        stop_after=options.stop_after,
    )
    summary.show(truncate=False)


def _report(options: argparse.Namespace) -> None:
    """Print the number of head offices (SIM) and branches (NAO) in a city."""
    lake = Lake(_get_spark(), options.lake)
    gold_tables = lake.read_gold(ESTABLISHMENTS), lake.read_gold(MUNICIPALITIES)
    count_offices(*gold_tables, options.city, options.status).show()


def _publish(options: argparse.Namespace) -> None:
    """Build the selected reports from the gold tables and write them to reports/<name>."""
    for name, report in publish_reports(
        _get_spark(), options.lake, options.reports
    ).items():
        print(name)
        report.show(truncate=False)


def _versions(options: argparse.Namespace) -> None:
    """List a table's versions and their run metrics, newest first."""
    table = _get_table(options)
    for version in table.history():
        print(
            version.number,
            version.run_id,
            version.facts,
            *table.locations(version),
            sep="\t",
        )


def _rollback(options: argparse.Namespace) -> None:
    """Roll back a table's latest load."""
    log.info("now showing the rows of run %s", _get_table(options).rollback().run_id)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table into evenly sized files."""
    _get_table(options).compact(options.files)


def _clean(options: argparse.Namespace) -> None:
    """Expire data that the retained runs do not need and print the directories to delete."""
    result = expire_old_versions(
        Lake(_get_spark(), options.lake), options.keep_runs, list(SPECS.values())
    )
    for folder in result.left:
        print(folder)


def _jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a named job on a directory of source tables."""
    job_kwargs = {"lake_dir": options.lake} if options.lake else {}
    result = JOBS[options.job](_get_spark(), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="registry-lake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        return sub

    def add_table_args(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument("--lake", required=True, help="the lake's folder")
        sub.add_argument("--layer", default="gold", help="default: %(default)s")
        sub.add_argument("--table", required=True)
        return sub

    sub = add_command("refresh", _refresh)
    sub.add_argument(
        "--landing", required=True, help="the folder that holds YYYY-MM/*.zip"
    )
    sub.add_argument("--lake", required=True, help="the lake's folder")
    sub.add_argument(
        "--month", type=_parse_month, help="YYYY-MM; default: the current month"
    )
    sub.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="load the month again, as a new run",
    )
    sub.add_argument(
        "--tables", nargs="+", choices=SPECS, default=[s.name for s in REGISTRY]
    )
    sub.add_argument(
        "--on-error", choices=get_args(OnError), default="skip", help="for bad shards"
    )
    sub.add_argument(
        "--stop-after", choices=get_args(Stage), help="a rerun resumes from there"
    )
    sub.add_argument(
        "--silver-files", type=_parse_positive_int, help="files per silver table"
    )
    sub.add_argument(
        "--gold-buckets",
        type=_parse_positive_int,
        help="bucket gold by key from now on",
    )

    sub = add_command("report", _report)
    sub.add_argument("--lake", required=True, help="the lake's folder")
    sub.add_argument("--city", default=DEFAULT_CITY, help="default: %(default)s")
    sub.add_argument("--status", default=ACTIVE, help="default: %(default)s")

    sub = add_command("publish", _publish)
    sub.add_argument("--lake", required=True, help="the lake's folder")
    sub.add_argument(
        "--reports", nargs="+", choices=REPORTS, default=list(MONTHLY_REPORTS)
    )

    add_table_args(add_command("versions", _versions))
    add_table_args(add_command("rollback", _rollback))
    add_table_args(add_command("compact", _compact)).add_argument(
        "--files", type=_parse_positive_int, required=True
    )
    sub = add_command("clean", _clean)
    sub.add_argument("--lake", required=True, help="the lake's folder")
    sub.add_argument(
        "--keep-runs", type=_parse_positive_int, default=2, help="default: %(default)s"
    )

    add_command("jobs", _jobs)
    sub = add_command("run", _run)
    sub.add_argument("job", choices=JOBS, metavar="JOB")
    sub.add_argument(
        "--data", required=True, help="the folder of the <name>.parquet tables"
    )
    sub.add_argument("--lake", help="keep the tables that the job stores in this lake")
    sub.add_argument("--output", help="write the result to this new Parquet folder")
    sub.add_argument(
        "--show",
        type=_parse_positive_int,
        default=20,
        help="rows to print without --output",
    )
    return parser


def _parse_month(text: str) -> str:
    try:
        return Run.of_month(text).month
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a positive number, got {text!r}")
    return int(text)


def _requires_lake_dir(job_name: str) -> bool:
    return "lake_dir" in inspect.signature(JOBS[job_name]).parameters


def _get_spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _get_table(options: argparse.Namespace) -> Table:
    return Lake(_get_spark(), options.lake).table(options.layer, options.table)
