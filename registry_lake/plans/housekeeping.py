"""Data retention: expire table versions superseded by later monthly runs. Runs only on demand."""

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import HASH
from registry_lake.dataset import Dataset
from registry_lake.lake import Lake
from registry_lake.plans.monthly import REQUESTED_MONTHS, backfill
from registry_lake.registry import REGISTRY
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.tables import ExpirationResult, Version
from registry_lake.spec import TableSpec

INVENTORY_SCHEMA = (
    "requested_month string, table_name string, layer string, retained boolean, "
    "n_rows bigint, n_hashes bigint, n_files bigint"
)


def list_finished_runs(lake: Lake) -> list[str]:
    """Return the IDs of the monthly runs that found a snapshot and finished, latest first."""
    return list(dict.fromkeys(v.run_id for v in lake.run_log().history() if v.run_id))


def get_version_after_run(
    lake: Lake, spec: TableSpec, layer: str, run_id: str
) -> Version | None:
    """Return the table version as of the end of a run, or None if the run had no such table."""
    if layer != "bronze":
        return lake.table(layer, spec.name).written_by(run_id)
    # A run without shards for the table reuses the bronze version of an earlier run.
    silver_version = lake.silver(spec).written_by(run_id)
    bronze_folders = silver_version.facts["bronze"] if silver_version else None
    return next(
        (v for v in lake.bronze(spec).history() if v.folders == bronze_folders), None
    )


def expire_old_versions(
    lake: Lake, keep_runs: int = 2, specs: Sequence[TableSpec] = REGISTRY
) -> ExpirationResult:
    """Retain the versions from each table's last ``keep_runs`` runs and expire the rest.

    Also retains the current versions, the previous gold version for rollback, and the latest bronze
    month, which a run without shards would reuse. Do not call while a run is in progress. Expired
    folders written by an earlier application are reported, not deleted (see :meth:`Table.expire`).
    """
    removed = []
    skipped = []
    finished_runs = list_finished_runs(lake)
    for spec in specs:
        retained_runs = list(
            islice(filter(lake.silver(spec).written_by, finished_runs), keep_runs)
        )
        load_versions = [
            v for v in lake.bronze(spec).history() if "selection" in v.facts
        ]
        retained_versions = {
            "bronze": [
                max(
                    load_versions,
                    key=lambda v: v.facts["selection"]["month"],
                    default=None,
                )
            ],
            "silver": [],
            "labels": [],
            "gold": list(islice(lake.gold(spec).history(), 2)),
        }
        for layer, versions in retained_versions.items():
            versions += [
                get_version_after_run(lake, spec, layer, run_id)
                for run_id in retained_runs
            ]
            result = lake.table(layer, spec.name).expire(filter(None, versions))
            removed += result.removed
            skipped += result.left
    return ExpirationResult(removed, skipped)


def build_inventory(
    lake: Lake, keep_runs: int = 2, specs: Sequence[TableSpec] = REGISTRY
) -> DataFrame:
    """List each run, table and layer, with current counts for the last ``keep_runs`` runs."""
    literal_rows, stats_dfs = [], []
    for run_index, run_id in enumerate(list_finished_runs(lake)):
        for spec in specs:
            for layer in ("bronze", "silver", "gold"):
                dimensions = (
                    run_id.partition("@")[0],
                    spec.name,
                    layer,
                    run_index < keep_runs,
                )
                if run_index >= keep_runs:
                    literal_rows.append((*dimensions, None, None, None))
                elif version := get_version_after_run(lake, spec, layer, run_id):
                    stats_dfs.append(
                        _aggregate_inventory_stats(
                            dimensions, lake.table(layer, spec.name).read(version)
                        )
                    )
                else:
                    literal_rows.append(
                        (*dimensions, 0, None if layer == "bronze" else 0, 0)
                    )
    return reduce(
        DataFrame.union,
        stats_dfs,
        create_literal_df(lake.spark, literal_rows, INVENTORY_SCHEMA),
    )


def lake_housekeeping(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run three monthly loads (100 silver files each), retain the last two, return an inventory."""
    lake = Lake.open(spark, lake_dir)
    landing = Dataset(spark, data_dir).landing_for(REQUESTED_MONTHS)
    backfill(lake, landing, REQUESTED_MONTHS, silver_files=100)
    expire_old_versions(lake)
    return build_inventory(lake)


def _aggregate_inventory_stats(dimensions: tuple, df: DataFrame) -> DataFrame:
    n_hashes = F.count_distinct(HASH) if HASH in df.columns else F.lit(None)
    return df.agg(
        *map(F.lit, dimensions), F.count("*"), n_hashes, F.lit(len(df.inputFiles()))
    )
