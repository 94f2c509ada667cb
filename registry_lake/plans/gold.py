"""Gold layer: the current row for every key ever loaded, maintained by upserts."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.columns import HASH, IMPORTED_AT, LABEL, LAST_SEEN, SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.lake import Lake, Run
from registry_lake.operators.changes import (
    apply_updates,
    nullify_unchanged,
    change_metrics,
    classify_changes,
    deduplicate,
    split_changes,
    upsert,
)
from registry_lake.operators.timeline import (
    change_label,
    rebuild_current_state,
    prune_hot_keys,
)
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY
from registry_lake.sources.tables import Version
from registry_lake.spec import TableSpec

log = logging.getLogger(__name__)


def stage_upsert(
    lake: Lake, spec: TableSpec, snapshot: DataFrame, run_id: str | None
) -> Version:
    """Classify a snapshot's changes against gold and write the merged result without publishing.

    Counts of new and updated rows are collected during the write and stored with the version.
    """
    gold = lake.gold(spec)
    current = gold.current()
    # An append or a correction leaves gold unbucketed, so check earlier versions as well.
    bucket_counts = (
        version.n_buckets for version in gold.history() if version.n_buckets
    )
    n_buckets = spec.gold_buckets or next(bucket_counts, None)
    target = None
    if current:
        target = (
            gold.read_partitioned(spec.key, n_buckets)
            if n_buckets
            else gold.read(current)
        )
    return gold.stage(
        upsert(target, snapshot, spec.key, n_buckets),
        run_id=run_id,
        bucket_by=spec.key,
        n_buckets=n_buckets,
        measure=change_metrics(spec.key),
        omit=[LABEL],
    )


def stage_labels(lake: Lake, spec: TableSpec) -> Version | None:
    """Stage an upsert from the labels table. Return None if it is empty or already applied."""
    gold, labels = lake.gold(spec), lake.labels(spec)
    source, target = labels.current(), gold.current()
    if source is None or not source.folders or gold.written_by(source.run_id):
        return None
    snapshot = labels.read(source)
    # Labels computed against a different gold version, such as before a rollback, are stale.
    if target and source.facts["compared"]["gold"] == target.folders:
        snapshot = nullify_unchanged(snapshot, spec.key)
    return stage_upsert(lake, spec, snapshot, source.run_id)


def publish_gold(lake: Lake, spec: TableSpec, staged: Version) -> Version:
    """Publish a staged gold version and log its change metrics."""
    lake.gold(spec).publish(staged)
    log.info(
        "%s: run %s published gold with %s", spec.name, staged.run_id, staged.facts
    )
    return staged


def load_snapshot(
    lake: Lake, spec: TableSpec, silver: DataFrame, day: date, run: Run | None = None
) -> Version:
    """Upsert the silver snapshot for ``day`` into gold. Idempotent per run.

    ``run`` defaults to the snapshot's own run, even for a late-arriving snapshot. Late rows whose
    key appears in a newer snapshot are ignored and counted in the version's ``n_superseded``.
    """
    run = run or Run.of_snapshot(day)
    if existing_version := lake.gold(spec).written_by(run.id):
        return existing_version
    snapshot = _filter_snapshot(silver, day).withColumn(IMPORTED_AT, F.lit(run.time))
    return publish_gold(lake, spec, stage_upsert(lake, spec, snapshot, run.id))


def apply_gold_corrections(
    lake: Lake, spec: TableSpec, corrections: DataFrame
) -> Version:
    """Update existing gold rows from the changed rows in ``corrections``, without inserting."""
    gold = lake.gold(spec)
    updated_df = apply_updates(gold.read(), corrections, spec.key)
    staged = gold.stage(updated_df, measure=change_metrics(spec.key), omit=[LABEL])
    return publish_gold(lake, spec, staged)


def append_new_keys(lake: Lake, spec: TableSpec, snapshot: DataFrame) -> Version:
    """Append deduplicated rows whose keys are not in gold, without rewriting existing files.

    This makes new registrations visible at a fraction of the cost of an upsert.
    """
    gold = lake.gold(spec)
    new_df, _ = split_changes(
        classify_changes(snapshot, gold.read_if_exists(), spec.key)
    )
    inserts = deduplicate(new_df, spec.key).withColumn(LAST_SEEN, F.col(IMPORTED_AT))
    return publish_gold(lake, spec, gold.stage(inserts, append=True))


def rebuild_gold(lake: Lake, spec: TableSpec, silver: DataFrame) -> Version:
    """Rebuild gold from multiple snapshots in a single write instead of one per snapshot.

    Every column is written, so full rows must be shuffled. Repartitioning by key up front does
    this once and eliminates both shuffles in :func:`rebuild_current_state`.
    """
    gold = lake.gold(spec)
    partitioned_df = prune_hot_keys(silver, spec.key).repartition(*spec.key)
    return gold.publish(
        replace(
            gold.stage(rebuild_current_state(partitioned_df, spec.key)),
            starts_over=True,
        )
    )


def count_changes(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the duplicate, new, updated, unchanged and null-key rows in each snapshot's upsert."""
    metrics = change_metrics(spec.key)
    metric_names = ["n_new", "n_updated", "n_unchanged", "n_null_key"]
    return (
        silver.groupBy(*spec.key, SNAPSHOT)
        .agg(F.count("*").alias("copies"), F.max(HASH).alias(HASH))
        .withColumn(LABEL, change_label(spec.key))
        .groupBy(F.lit(spec.name).alias("table_name"), SNAPSHOT)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_dropped"),
            *(metrics[name].alias(name) for name in metric_names),
        )
    )


def gold_initial_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Create the gold establishments table from the first snapshot."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    return _load_sequentially(dataset, lake, ESTABLISHMENTS, n_runs=1)


def gold_establishments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert every establishment snapshot into the gold table, one run per snapshot."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    return _load_sequentially(dataset, lake, ESTABLISHMENTS)


def gold_bucketed_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert every snapshot into a gold table bucketed by key to avoid shuffling the target."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    spec = replace(
        ESTABLISHMENTS, gold_buckets=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return _load_sequentially(dataset, lake, spec)


def gold_municipalities(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert every municipality snapshot into the gold table, one run per snapshot."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    return _load_sequentially(dataset, lake, MUNICIPALITIES)


def gold_replay(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reload the latest snapshot a month later, simulating a month with no new snapshot."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    silver = dataset.silver()
    with dataset.by_snapshot() as snapshot_dates:
        rebuild_gold(lake, ESTABLISHMENTS, silver)
        if snapshot_dates:
            next_run = Run.of_snapshot(snapshot_dates[-1] + timedelta(days=31))
            load_snapshot(lake, ESTABLISHMENTS, silver, snapshot_dates[-1], next_run)
    return lake.read_gold(ESTABLISHMENTS)


def gold_rollback(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load and publish the latest snapshot, then roll gold back to the previous version."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    with dataset.by_snapshot() as snapshot_dates:
        _load_snapshot_last(lake, dataset.silver(), max(snapshot_dates, default=None))
    lake.gold(ESTABLISHMENTS).rollback()
    return lake.read_gold(ESTABLISHMENTS)


def gold_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill the second month after all the others, without overwriting newer values."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    with dataset.by_snapshot() as snapshot_dates:
        _load_snapshot_last(
            lake, dataset.silver(), min(snapshot_dates[1:], default=None)
        )
    return lake.read_gold(ESTABLISHMENTS)


def gold_corrections(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply the latest snapshot's updates to existing gold rows, without inserting new keys."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    with dataset.by_snapshot() as snapshot_dates:
        silver = dataset.silver()
        latest_date = max(snapshot_dates, default=None)
        _rebuild_without_snapshot(lake, silver, latest_date)
        apply_gold_corrections(
            lake, ESTABLISHMENTS, _filter_snapshot(silver, latest_date)
        )
    return lake.read_gold(ESTABLISHMENTS)


def gold_additions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the latest snapshot's new keys to gold without rewriting existing rows."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    with dataset.by_snapshot() as snapshot_dates:
        silver = dataset.silver()
        latest_date = max(snapshot_dates, default=None)
        _rebuild_without_snapshot(lake, silver, latest_date)
        append_new_keys(lake, ESTABLISHMENTS, _filter_snapshot(silver, latest_date))
    return lake.read_gold(ESTABLISHMENTS)


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, updated and unchanged rows per load, with a running total of gold rows."""
    dataset = Dataset(spark, data_dir)
    counts = [count_changes(dataset.silver(spec), spec) for spec in REGISTRY]
    cumulative_window = Window.partitionBy("table_name").orderBy(SNAPSHOT)
    return reduce(DataFrame.unionByName, counts).withColumn(
        "gold_rows", F.sum("n_new").over(cumulative_window)
    )


def _filter_snapshot(silver: DataFrame, day: date | None) -> DataFrame:
    return silver.filter(F.col(SNAPSHOT) == day).drop(SNAPSHOT)


def _load_sequentially(
    dataset: Dataset, lake: Lake, spec: TableSpec, n_runs: int | None = None
) -> DataFrame:
    silver = dataset.silver(spec)
    with dataset.by_snapshot(spec) as snapshot_dates:
        for day in snapshot_dates[:n_runs]:
            load_snapshot(lake, spec, silver, day)
    if not lake.gold(spec).current():
        rebuild_gold(lake, spec, silver)
    return lake.read_gold(spec)


def _rebuild_without_snapshot(lake: Lake, silver: DataFrame, day: date | None) -> None:
    rebuild_gold(
        lake, ESTABLISHMENTS, silver.filter(F.col(SNAPSHOT) != day) if day else silver
    )


def _load_snapshot_last(lake: Lake, silver: DataFrame, day: date | None) -> None:
    """Build gold from all other snapshots, then upsert the snapshot for ``day``."""
    _rebuild_without_snapshot(lake, silver, day)
    if day:
        load_snapshot(lake, ESTABLISHMENTS, silver, day)
