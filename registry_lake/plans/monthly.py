"""Monthly pipeline: load landed archives through bronze, silver, change labels and gold."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.lake import Lake, Run
from registry_lake.operators.standardize import standardize
from registry_lake.plans.bronze import NoSnapshotAvailable, OnError, load_bronze
from registry_lake.plans.gold import publish_gold, stage_labels
from registry_lake.plans.labels import label_silver
from registry_lake.plans.silver import build_silver
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY, TAX_REGIMES
from registry_lake.reports.offices import count_offices
from registry_lake.session import run_concurrently
from registry_lake.sources.landing import LandingFolder
from registry_lake.sources.literals import create_empty_df, create_literal_df
from registry_lake.sources.shards import MAX_MONTHS_BACK
from registry_lake.sources.tables import Table
from registry_lake.spec import TableSpec

log = logging.getLogger(__name__)

Stage = Literal["bronze", "silver", "labels", "gold_files", "gold"]

# Months requested by the job entry points below.
REQUESTED_MONTHS = ("2026-03", "2026-04", "2026-06")

SUMMARY_SCHEMA = (
    "requested_month string, table_name string, chosen_month string, shards_loaded bigint, "
    "shards_failed bigint, bronze_rows bigint, n_new bigint, n_updated bigint, gold_rows bigint, "
    "run_time timestamp"
)


def refresh(
    spark: SparkSession,
    landing_dir: str,
    lake_dir: str,
    month: str | None = None,
    *,
    run_time: datetime | None = None,
    specs: Sequence[TableSpec] = REGISTRY,
    months_back: int = MAX_MONTHS_BACK,
    on_error: OnError = "skip",
    silver_files: int | None = None,
    stop_after: Stage | None = None,
) -> DataFrame:
    """Load one month's archives into the lake and return a summary row per table.

    A stage starts once the previous one has succeeded for every table. Each stage tags its output
    with the run ID, so rerunning with the same arguments is idempotent and resumes where the run
    stopped. A table with no loadable shard keeps its existing bronze rows, which the downstream
    stages reprocess.

    Args:
        month: Month to request, as ``YYYY-MM``. Defaults to the current month.
        run_time: Audit timestamp for the rows. Defaults to the month's scheduled time. Pass a
            different value to reload a month as a new run, e.g. after more shards have landed.
        specs: Tables to load.
        months_back: Maximum number of months to look back for a published snapshot.
        on_error: Whether a bad shard is recorded and skipped, or fails the run.
        silver_files: Number of evenly sized files to write for each silver table.
        stop_after: Stop once this stage is persisted, e.g. to inspect the labels before they are
            merged into gold. A stopped run returns an empty summary.

    Raises:
        NoSnapshotAvailable: No month is available; the lake is unchanged.
    """
    if stop_after not in (None, *get_args(Stage)):
        raise ValueError(
            f"stop_after must be one of {get_args(Stage)}, got {stop_after!r}"
        )
    lake = Lake(spark, lake_dir)
    landing = LandingFolder(spark, landing_dir)
    run = Run.of_month(month, run_time)
    staged = {}

    def for_each_table(step: Callable[[TableSpec], Any]) -> dict[TableSpec, Any]:
        results = run_concurrently(spark, *(partial(step, spec) for spec in specs))
        return dict(zip(specs, results, strict=True))

    def publish(spec: TableSpec) -> None:
        if staged[spec]:
            publish_gold(lake, spec, staged[spec])

    stages = {
        "bronze": lambda: load_bronze(
            lake, landing, run, specs, months_back=months_back, on_error=on_error
        ),
        "silver": lambda: for_each_table(
            partial(build_silver, lake, run=run, n_files=silver_files)
        ),
        "labels": lambda: for_each_table(partial(label_silver, lake)),
        "gold_files": lambda: staged.update(
            for_each_table(partial(stage_labels, lake))
        ),
        "gold": lambda: for_each_table(publish),
    }
    if not all(lake.gold(spec).written_by(run.id) for spec in specs):
        for name, stage in stages.items():
            stage()
            log.info("run %s: %s done", run.id, name)
            if name == stop_after:
                return create_empty_df(spark, SUMMARY_SCHEMA)
    summary = create_literal_df(
        spark, [_build_summary_row(lake, spec, run) for spec in specs], SUMMARY_SCHEMA
    )
    if any(staged.values()) or not lake.run_log().written_by(run.id):
        lake.run_log().append(summary.coalesce(1), run_id=run.id)
    return summary


def backfill(
    lake: Lake, landing: LandingFolder, months: Sequence[str], **options: Any
) -> None:
    """Run :func:`refresh` for each month in order, skipping months with no available snapshot."""
    for month in months:
        try:
            refresh(lake.spark, landing.path, lake.root, month, **options)
        except NoSnapshotAvailable as exc:
            log.warning("no run for %s: %s", month, exc)


def _build_summary_row(lake: Lake, spec: TableSpec, run: Run) -> tuple:
    """Build a summary row from the metrics recorded at write time, avoiding table scans."""

    def get_metrics(table: Table) -> dict[str, Any]:
        version = table.written_by(run.id)
        return version.facts if version else {}

    shards, silver, gold = map(
        get_metrics, (lake.shard_log(spec), lake.silver(spec), lake.gold(spec))
    )
    return (
        run.month,
        spec.name,
        shards.get("month"),
        shards.get("n_files", 0),
        shards.get("n_failed", 0),
        silver.get("rows_written", 0),
        gold.get("n_new", 0),
        gold.get("n_updated", 0),
        gold.get("rows_written", 0),
        run.time,
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the monthly job for March, April and June 2026 and return the stored run summaries."""
    lake = Lake.open(spark, lake_dir)
    backfill(
        lake, Dataset(spark, data_dir).landing_for(REQUESTED_MONTHS), REQUESTED_MONTHS
    )
    return lake.run_log().read_or_empty(SUMMARY_SCHEMA).drop("run_time")


def monthly_refresh_restart(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load March 2026, then May with three stops and restarts, and return gold establishments."""
    lake = Lake.open(spark, lake_dir)
    first_month = "2026-03"
    second_month = "2026-05"
    landing = Dataset(spark, data_dir).landing_for([first_month, second_month])
    backfill(lake, landing, [first_month])
    for stop_after in ("labels", "gold_files", "gold", None):
        backfill(lake, landing, [second_month], stop_after=stop_after)
    return _read_gold_or_empty(lake, ESTABLISHMENTS)


def archives_to_office_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run three monthly loads end to end and return the head-office and branch report."""
    lake = Lake.open(spark, lake_dir)
    backfill(
        lake, Dataset(spark, data_dir).landing_for(REQUESTED_MONTHS), REQUESTED_MONTHS
    )
    return count_offices(
        _read_gold_or_empty(lake, ESTABLISHMENTS),
        _read_gold_or_empty(lake, MUNICIPALITIES),
    )


def declared_table_refresh(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the March and May 2026 tax regime exports into gold using only their table spec."""
    lake = Lake.open(spark, lake_dir)
    months = ["2026-03", "2026-05"]
    landing = Dataset(spark, data_dir).landing_for(months, [TAX_REGIMES], months_back=0)
    backfill(lake, landing, months, specs=[TAX_REGIMES], months_back=0)
    return _read_gold_or_empty(lake, TAX_REGIMES)


def _read_gold_or_empty(lake: Lake, spec: TableSpec) -> DataFrame:
    """Read the gold table, or return an empty DataFrame if it never had a loadable shard."""
    if lake.gold(spec).current():
        return lake.read_gold(spec)
    return standardize(
        create_empty_df(lake.spark, spec.raw_schema), spec, F.current_timestamp()
    )
