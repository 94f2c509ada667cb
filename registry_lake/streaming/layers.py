"""Silver and current-state tables updated incrementally instead of by a monthly batch load.

The persisted tables are the only state. There is no in-memory state to retain or expire, so rows
can arrive arbitrarily late.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_lake.columns import HASH, IMPORTED_AT, SNAPSHOT, UPDATED_AT
from registry_lake.dataset import Dataset, clean_snapshots
from registry_lake.lake import Lake
from registry_lake.operators.changes import get_null_key_rows
from registry_lake.operators.history import get_latest_rows, resolve_latest
from registry_lake.operators.timeline import PACKED, pack_columns
from registry_lake.registry import ESTABLISHMENTS
from registry_lake.session import run_concurrently
from registry_lake.sources.tables import Table
from registry_lake.spec import TableSpec
from registry_lake.streaming.keyed import KeyedTable
from registry_lake.streaming.runner import start


def live_silver(lake: Lake, spec: TableSpec = ESTABLISHMENTS) -> Table:
    """Return the silver table of cleaned rows, deduplicated within and partitioned by snapshot."""
    return lake.table("live", f"silver_{spec.name}")


def live_gold(lake: Lake, spec: TableSpec = ESTABLISHMENTS) -> KeyedTable:
    """Return the gold table, which holds the latest snapshot row for each key without nulls."""
    table = lake.table("live", f"gold_{spec.name}")
    return KeyedTable(table, partial(resolve_latest, key=spec.key))


def append_distinct(
    lake: Lake,
    arrivals: DataFrame,
    spec: TableSpec = ESTABLISHMENTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming rows and append them to silver, deduplicating on row hash and snapshot.

    Each batch reads only the hash column of the affected snapshots; other partitions are pruned.
    """
    table = live_silver(lake, spec)
    dedup_key = [HASH, SNAPSHOT]

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        cleaned_df = clean_snapshots(batch_df, spec).drop(IMPORTED_AT, UPDATED_AT)
        deduped_df = (
            pack_columns(cleaned_df, *dedup_key)
            .groupBy(*dedup_key)
            .agg(F.first(PACKED).alias(PACKED))
        )
        silver_df = table.read_if_exists()
        if silver_df is not None:
            snapshot_dates = [
                row[0] for row in batch_df.select(SNAPSHOT).distinct().collect()
            ]
            existing_df = silver_df.filter(F.col(SNAPSHOT).isin(snapshot_dates))
            deduped_df = deduped_df.join(existing_df, dedup_key, "anti")
        new_df = deduped_df.select(SNAPSHOT, HASH, f"{PACKED}.*")
        table.append(new_df, run_id=run_id, partition_by=[SNAPSHOT])

    raw_df = arrivals.select(*spec.columns, SNAPSHOT)
    return start(lake, f"silver_{spec.name}", raw_df, process_batch, interval)


def upsert_latest(
    lake: Lake,
    arrivals: DataFrame,
    spec: TableSpec = ESTABLISHMENTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming rows into the current-state table; older snapshots never replace newer ones.

    Rows with a null in any key column are written to ``quarantine/live_<table>_keys``.
    """
    table = live_gold(lake, spec)
    quarantine = lake.table("quarantine", f"live_{spec.name}_keys")

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        cleaned_df = clean_snapshots(batch_df, spec)

        def quarantine_null_keys() -> None:
            if not quarantine.is_from(run_id):
                quarantine.append(
                    get_null_key_rows(cleaned_df, spec.key), run_id=run_id
                )

        run_concurrently(
            lake.spark,
            quarantine_null_keys,
            lambda: table.add(get_latest_rows(cleaned_df, spec.key), run_id),
        )

    raw_df = arrivals.select(*spec.columns, SNAPSHOT)
    return start(lake, f"gold_{spec.name}", raw_df, process_batch, interval)


def stream_silver_dedupe(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Standardise and deduplicate establishment rows as they arrive."""
    lake = Lake.open(spark, lake_dir)
    arrivals = Dataset(spark, data_dir).stream()
    append_distinct(lake, arrivals).awaitTermination()
    return live_silver(lake).read()


def stream_gold_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of establishment rows into the current-state table."""
    lake = Lake.open(spark, lake_dir)
    arrivals = Dataset(spark, data_dir).stream()
    upsert_latest(lake, arrivals).awaitTermination()
    return live_gold(lake).read()
