"""Change labels: classify silver rows against gold and persist them for review before merging."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.lake import Lake
from registry_lake.operators.changes import classify_changes
from registry_lake.plans.gold import rebuild_gold
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES
from registry_lake.session import run_concurrently
from registry_lake.sources.tables import Table
from registry_lake.spec import TableSpec

log = logging.getLogger(__name__)


def label_changes(gold: Table, snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """Classify snapshot rows against the gold table, without shuffling gold if it is bucketed."""
    version = gold.current()
    if version and version.n_buckets:
        return classify_changes(
            snapshot, gold.read_partitioned(spec.key, version.n_buckets), spec.key
        )
    return classify_changes(snapshot, gold.read_if_exists(), spec.key)


def label_silver(lake: Lake, spec: TableSpec) -> None:
    """Classify silver rows against gold and write them to the labels table.

    Silver and gold are not modified. The table's metadata records which silver and gold files
    were compared. A rerun overwrites the labels if either has changed and is otherwise a no-op.
    """
    silver = lake.silver(spec)
    gold = lake.gold(spec)
    labels = lake.labels(spec)
    source = silver.current()
    target = gold.current()
    labels_version = labels.current()
    if source is None:
        log.warning("%s has no silver table, so there is nothing to label", spec.name)
        return
    input_folders = {"silver": source.folders, "gold": target.folders if target else []}
    if labels_version and labels_version.facts.get("compared") == input_folders:
        return
    labelled = label_changes(gold, silver.read(source), spec)
    labels.overwrite(labelled, run_id=source.run_id, facts={"compared": input_folders})


def classify_establishments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Label the latest snapshot's establishments as new, updated or unchanged."""
    return _label_latest_snapshot(
        Dataset(spark, data_dir), Lake.open(spark, lake_dir), ESTABLISHMENTS
    )


def classify_municipalities(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Label the latest snapshot's municipalities as new, updated or unchanged."""
    return _label_latest_snapshot(
        Dataset(spark, data_dir), Lake.open(spark, lake_dir), MUNICIPALITIES
    )


def _label_latest_snapshot(dataset: Dataset, lake: Lake, spec: TableSpec) -> DataFrame:
    silver = dataset.silver(spec)
    with dataset.by_snapshot(spec) as snapshots:
        is_latest = F.col(SNAPSHOT) == max(snapshots, default=None)
        run_concurrently(
            dataset.spark,
            lambda: rebuild_gold(lake, spec, silver.filter(~is_latest)),
            lambda: lake.silver(spec).overwrite(
                silver.filter(is_latest).drop(SNAPSHOT)
            ),
        )
    label_silver(lake, spec)
    return lake.labels(spec).read()
