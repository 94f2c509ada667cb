"""History tables for data that gold does not retain: row versions, deletes and field changes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.lake import Lake, Run
from registry_lake.operators.changes import get_null_key_rows
from registry_lake.operators.history import extend_history, merge_mirror
from registry_lake.operators.timeline import build_change_feed, compare_fields
from registry_lake.registry import ESTABLISHMENTS
from registry_lake.session import run_concurrently
from registry_lake.sources.scratch import materialized
from registry_lake.sources.tables import Table
from registry_lake.spec import TableSpec


class OutOfOrderSnapshot(ValueError):
    """Raised when a snapshot is older than one already loaded into the table."""


def rebuild_history(
    lake: Lake, spec: TableSpec, silver: DataFrame, end_date: date
) -> Table:
    """Overwrite ``history/<table>`` with the row versions of all snapshots through ``end_date``."""
    table = lake.table("history", spec.name)
    history_df = extend_history(
        None, silver.filter(F.col(SNAPSHOT) <= end_date), spec.key
    )
    table.overwrite(history_df, facts={"through": end_date.isoformat()})
    return table


def add_to_history(lake: Lake, spec: TableSpec, silver: DataFrame, day: date) -> Table:
    """Add the snapshot for ``day`` to ``history/<table>`` without reading earlier snapshots."""
    table = lake.table("history", spec.name)
    history_df = extend_history(
        _read_version_before(table, day), _filter_snapshot(silver, day), spec.key
    )
    table.overwrite(history_df, facts={"through": day.isoformat()})
    return table


def sync_mirror(
    lake: Lake,
    spec: TableSpec,
    silver: DataFrame,
    day: date,
    incomplete: DataFrame | None = None,
) -> Table:
    """Merge the snapshot for ``day`` into ``mirror/<table>``, soft-deleting missing keys.

    Rows with a null key column cannot be tracked over time and go to ``quarantine/<table>_keys``.
    Finding them takes a second scan, unless the caller passes them as ``incomplete``.
    """
    table, quarantine = _mirror_tables(lake, spec)
    snapshot = _filter_snapshot(silver, day)
    run_id = Run.of_snapshot(day).id
    merged = merge_mirror(
        _read_version_before(table, day), snapshot.drop(SNAPSHOT), spec.key, day
    )

    def quarantine_null_keys() -> None:
        if not quarantine.written_by(run_id):
            null_key_df = (
                get_null_key_rows(snapshot, spec.key)
                if incomplete is None
                else incomplete
            )
            quarantine.append(_filter_snapshot(null_key_df, day), run_id=run_id)

    metadata = {"through": day.isoformat()}
    run_concurrently(
        lake.spark,
        quarantine_null_keys,
        lambda: table.overwrite(merged, run_id=run_id, facts=metadata),
    )
    return table


def catch_up_mirror(
    lake: Lake, spec: TableSpec, silver: DataFrame, snapshot_dates: Sequence[date]
) -> Table:
    """Run :func:`sync_mirror` sequentially for each snapshot not yet merged into the mirror.

    A single scan finds the null-key rows for all of these runs. They are materialized sorted by
    snapshot date, so each run can skip the data of other snapshots.
    """
    table, quarantine = _mirror_tables(lake, spec)
    run_ids = {day: Run.of_snapshot(day).id for day in snapshot_dates}
    # A rerun resumes at the latest merge, whose quarantine write may not have completed.
    pending_dates = [
        day
        for day in snapshot_dates
        if table.is_from(run_ids[day]) or not table.written_by(run_ids[day])
    ]
    dates_to_scan = [
        day for day in pending_dates if not quarantine.written_by(run_ids[day])
    ]
    null_key_df = get_null_key_rows(
        silver.filter(F.col(SNAPSHOT).isin(dates_to_scan)), spec.key
    )
    with materialized(null_key_df.sortWithinPartitions(SNAPSHOT)) as incomplete:
        for day in pending_dates:
            sync_mirror(lake, spec, silver, day, incomplete)
    return table


def establishment_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store every version of each establishment, adding the latest snapshot incrementally."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    silver = dataset.silver()
    with dataset.by_snapshot() as snapshot_dates:
        if not snapshot_dates:
            return extend_history(None, silver, ESTABLISHMENTS.key)
        if len(snapshot_dates) > 1:
            rebuild_history(lake, ESTABLISHMENTS, silver, snapshot_dates[-2])
        return add_to_history(lake, ESTABLISHMENTS, silver, snapshot_dates[-1]).read()


def gold_sync_with_deletes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the snapshots sequentially into a table that mirrors the source, including deletes."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    silver = dataset.silver()
    with dataset.by_snapshot() as snapshot_dates:
        table = catch_up_mirror(
            lake, ESTABLISHMENTS, silver, snapshot_dates or [date.today()]
        )
    return table.read()


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a change feed of inserts, updates and deletes, partitioned by snapshot date."""
    dataset = Dataset(spark, data_dir)
    table = Lake.open(spark, lake_dir).table("feed", ESTABLISHMENTS.name)
    feed = build_change_feed(dataset.silver(), ESTABLISHMENTS.key, dataset.snapshots())
    return table.read(table.overwrite(feed, partition_by=[SNAPSHOT]))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed field in each update, with its old and new values."""
    key = ESTABLISHMENTS.key
    updates = compare_fields(
        Dataset(spark, data_dir).silver(), key, ESTABLISHMENTS.attributes
    )
    return updates.select("*", F.inline("changes")).select(
        *key, SNAPSHOT, "column_name", "previous_snapshot", "old_value", "new_value"
    )


def _filter_snapshot(silver: DataFrame, day: date) -> DataFrame:
    return silver.filter(F.col(SNAPSHOT) == day)


def _mirror_tables(lake: Lake, spec: TableSpec) -> tuple[Table, Table]:
    return lake.table("mirror", spec.name), lake.table(
        "quarantine", f"{spec.name}_keys"
    )


def _read_version_before(table: Table, day: date) -> DataFrame | None:
    version = table.current()
    watermark = version.facts.get("through", "") if version else ""
    if watermark > day.isoformat():
        raise OutOfOrderSnapshot(
            f"{table.path} already holds {watermark}, so {day} comes too late"
        )
    return table.read(version) if version else None
