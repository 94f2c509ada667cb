"""Bronze layer: load one month's archives into raw tables, overwriting the previous month."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from itertools import takewhile
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.lake import Lake, Run
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY
from registry_lake.session import run_concurrently
from registry_lake.sources.archives import OK, Volume, check_shards, unpack
from registry_lake.sources.delimited import parse_lines
from registry_lake.sources.filesystem import Folder
from registry_lake.sources.landing import LandingFolder
from registry_lake.sources.scratch import materialize
from registry_lake.sources.shards import (
    MAX_MONTHS_BACK,
    find_shards,
    is_selected,
    summarize_shard_numbering,
)
from registry_lake.sources.tables import Table, Version
from registry_lake.spec import TableSpec

log = logging.getLogger(__name__)

OnError = Literal["skip", "fail"]

COMPACTED_FILE_BYTES = 256 << 20


class NoSnapshotAvailable(LookupError):
    """Raised when neither the requested month nor any fallback month has a shard to load."""


class InvalidShards(RuntimeError):
    """Raised when selected shards fail validation and ``on_error`` is ``"fail"``."""


@dataclass(frozen=True)
class SnapshotSelection:
    """The month to load and the first missing shard number for each table that has shards."""

    month: str
    first_gaps: dict[str, int]


def list_shards(
    landing: LandingFolder, specs: Sequence[TableSpec], months: Sequence[str]
) -> DataFrame:
    """Materialize the shard listing for ``months`` so all steps of a run see the same shards."""
    return materialize(find_shards(landing.files(months), specs))


def select_snapshot(shards: DataFrame) -> SnapshotSelection | None:
    """Select the latest month in which any table has a shard to load, or None if there is none."""
    # Collects only one row per month and table.
    summaries = summarize_shard_numbering(shards).filter("n_selected > 0").collect()
    if not summaries:
        return None
    month = max(row.month for row in summaries)
    return SnapshotSelection(
        month,
        {row.table_name: row.first_gap for row in summaries if row.month == month},
    )


def load_bronze(
    lake: Lake,
    landing: LandingFolder,
    run: Run | None = None,
    specs: Sequence[TableSpec] = REGISTRY,
    *,
    only: Sequence[TableSpec] | None = None,
    months_back: int = MAX_MONTHS_BACK,
    on_error: OnError = "skip",
) -> SnapshotSelection:
    """Load the requested month into bronze, falling back to the latest available earlier month.

    Each table's shard log records the month's shards with their row counts or skip reasons.
    A table without a loadable shard keeps the rows of its latest month.

    Args:
        run: The run that specifies the requested month. Defaults to the current month.
        specs: The tables that are published together. All are loaded from the same month.
        only: The subset of ``specs`` to load.
        months_back: The maximum number of months to look back for a published snapshot.
        on_error: Whether an invalid shard is skipped or raises :class:`InvalidShards`.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', got {on_error!r}")
    run = run or Run.of_month()
    tables = specs if only is None else only
    completed = [spec for spec in tables if lake.bronze(spec).is_from(run.id)]
    if completed:
        # A resumed run reuses its original month even if a newer one has landed since.
        selection = SnapshotSelection(
            **lake.bronze(completed[0]).current().facts["selection"]
        )
        if len(completed) == len(tables):
            return selection
        shards = list_shards(landing, specs, [selection.month])
    else:
        months = run.months_back(months_back)
        shards = list_shards(landing, specs, months)
        selection = select_snapshot(shards)
        if selection is None:
            raise NoSnapshotAvailable(
                f"{landing.path} has no shards for {', '.join(months)}"
            )
    load = partial(_load_table, lake, landing, shards, run, selection, on_error)
    run_concurrently(
        lake.spark, *(partial(load, spec) for spec in tables if spec not in completed)
    )
    return selection


def _load_table(
    lake: Lake,
    landing: LandingFolder,
    listed: DataFrame,
    run: Run,
    selection: SnapshotSelection,
    on_error: OnError,
    spec: TableSpec,
) -> None:
    shards = listed.filter(
        (F.col("month") == selection.month) & (F.col("table_name") == spec.name)
    )
    selected = is_selected(selection.first_gaps.get(spec.name, 0))
    is_valid = F.col("status") == OK
    shard_log = lake.shard_log(spec)
    log_version = shard_log.overwrite(
        check_shards(landing, shards, [spec], selected),
        run_id=run.id,
        measure={
            "n_failed": F.count_if(selected & ~is_valid),
            "n_ignored": F.count_if(~selected),
            **Volume.aggregates(F.when(is_valid, F.col("size"))),
        },
        facts={"month": selection.month},
    )
    if n_ignored := log_version.facts["n_ignored"]:
        log.warning(
            "%s: %d shards follow a numbering gap and are ignored", spec.name, n_ignored
        )
    if n_failed := log_version.facts["n_failed"]:
        message = f"{spec.name}: {n_failed} bad shards in {selection.month}, see {shard_log.path}"
        if on_error == "fail":
            raise InvalidShards(message)
        log.warning(message)
    volume = Volume.from_facts(log_version.facts)
    if not volume.n_files:
        log.warning(
            "%s: nothing to load in %s, the newest rows stay",
            spec.name,
            selection.month,
        )
        _restore_latest_month(lake.bronze(spec))
        return
    lines = unpack(
        landing, shard_log.read(log_version).filter(is_valid), spec.encoding, volume
    )
    version = lake.bronze(spec).overwrite(
        parse_lines(lines.select("line"), spec),
        run_id=run.id,
        facts={"selection": asdict(selection)},
    )
    log.info(
        "%s: %d rows from %d shards",
        spec.name,
        version.facts["rows_written"],
        volume.n_files,
    )


def _restore_latest_month(bronze: Table) -> None:
    """Restore bronze to its latest month so this run does not use stale rows from a backfill."""

    def get_month(version: Version) -> str:
        return version.facts.get("selection", {}).get("month", "")

    load_versions = list(takewhile(get_month, bronze.history()))
    if (
        load_versions
        and (latest := max(load_versions, key=get_month)) is not load_versions[0]
    ):
        bronze.restore(latest)


def bronze_establishments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the establishment archives for July 2026, falling back to an earlier month if needed."""
    lake = Lake.open(spark, lake_dir)
    month = "2026-07"
    landing = Dataset(spark, data_dir).landing_for([month], [ESTABLISHMENTS])
    load_bronze(lake, landing, Run.of_month(month), only=[ESTABLISHMENTS])
    return lake.bronze(ESTABLISHMENTS).read_or_empty(ESTABLISHMENTS.raw_schema)


def bronze_municipalities(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the municipality archives for March 2026, then overwrite the table with April's."""
    lake = Lake.open(spark, lake_dir)
    months = ["2026-03", "2026-04"]
    landing = Dataset(spark, data_dir).landing_for(months, [MUNICIPALITIES])
    for month in months:
        with suppress(NoSnapshotAvailable):
            load_bronze(lake, landing, Run.of_month(month), only=[MUNICIPALITIES])
    return lake.bronze(MUNICIPALITIES).read_or_empty(MUNICIPALITIES.raw_schema)


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    n_files: int | None = None,
) -> DataFrame:
    """Write the raw snapshots sequentially, then compact them into evenly sized files.

    Unless ``n_files`` is set, the target file size is 256 MB, with at least one file per core.
    """
    dataset = Dataset(spark, data_dir)
    name = ESTABLISHMENTS.name
    raw = dataset.read(name)
    table = Lake.open(spark, lake_dir).table("bronze", f"{name}_snapshots")
    with dataset.by_snapshot() as snapshot_dates:
        table.overwrite(
            raw.filter(F.col(SNAPSHOT) == min(snapshot_dates, default=None))
        )
        for day in snapshot_dates[1:]:
            table.append(raw.filter(F.col(SNAPSHOT) == day))
    _, total_bytes = Folder(spark, table.path).usage()
    default_n_files = max(
        total_bytes // COMPACTED_FILE_BYTES, spark.sparkContext.defaultParallelism
    )
    return table.read(table.compact(n_files or default_n_files))
