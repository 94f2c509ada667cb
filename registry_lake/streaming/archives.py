"""Exactly-once streaming ingestion of archives into the bronze layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_lake.dataset import Dataset
from registry_lake.lake import Lake
from registry_lake.registry import REGISTRY
from registry_lake.session import run_concurrently
from registry_lake.sources.archives import OK, Volume, check_shards, unpack
from registry_lake.sources.delimited import parse_lines
from registry_lake.sources.landing import FILES_SCHEMA, LandingFolder
from registry_lake.sources.scratch import materialized
from registry_lake.sources.shards import find_shards, select_shards
from registry_lake.sources.tables import Table
from registry_lake.spec import TableSpec
from registry_lake.streaming.runner import start

WAITING = "waiting"

LEDGER_SCHEMA = (
    f"{FILES_SCHEMA}, month string, table_name string, shard_number bigint, "
    "error string, width int, status string, n_rows bigint"
)


def shard_ledger(lake: Lake) -> Table:
    """Return the ledger of received shards, each marked waiting or with its validation result."""
    return lake.table("live", "shards")


def live_bronze(lake: Lake, spec: TableSpec) -> Table:
    """Return the bronze table of raw rows ingested so far, partitioned by month."""
    return lake.table("live", f"bronze_{spec.name}")


def ingest_archives(
    lake: Lake,
    downloads: DataFrame,
    specs: Sequence[TableSpec] = REGISTRY,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of ``(file_path, content)`` downloads into bronze.

    A numbered shard is held in the lake's ``landing`` directory until all lower-numbered shards
    for its month and table have arrived. The ledger is committed last, so a retried batch selects
    the same shards and skips the bronze tables it has already written.
    """
    landing = LandingFolder(lake.spark, f"{lake.root}/landing")
    ledger = shard_ledger(lake)

    def append_to_bronze(checked_df: DataFrame, run_id: str, spec: TableSpec) -> None:
        valid_df = checked_df.filter(
            (F.col("table_name") == spec.name) & (F.col("status") == OK)
        )
        bronze = live_bronze(lake, spec)
        volume = Volume.of(valid_df)
        if volume.n_files and not bronze.is_from(run_id):
            lines_df = unpack(landing, valid_df, spec.encoding, volume)
            month = F.substring_index("file_path", "/", 1).alias("month")
            parsed_df = parse_lines(lines_df.select(month, "line"), spec)
            bronze.append(parsed_df, run_id=run_id, partition_by=["month"])

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        if ledger.is_from(run_id):
            return
        ledger_df = ledger.read_or_empty(LEDGER_SCHEMA)
        new_df = find_shards(batch_df, specs).join(ledger_df, "file_path", "left_anti")
        landed_df = find_shards(
            landing.receive(new_df).dropDuplicates(["file_path"]), specs
        )
        with materialized(landed_df.withColumn("status", F.lit(WAITING))) as waiting_df:
            shards_df = ledger_df.unionByName(waiting_df, allowMissingColumns=True)
            ready_df = select_shards(shards_df).filter(
                F.col("selected") & (F.col("status") == WAITING)
            )
            with materialized(
                check_shards(landing, ready_df.select(*landed_df.columns), specs)
            ) as checked_df:
                load_tasks = [
                    partial(append_to_bronze, checked_df, run_id, spec)
                    for spec in specs
                ]
                run_concurrently(lake.spark, *load_tasks)
                updated_df = shards_df.join(
                    checked_df, "file_path", "left_anti"
                ).unionByName(checked_df)
                ledger.overwrite(updated_df.hint("rebalance"), run_id=run_id)

    return start(
        lake,
        "archives",
        downloads.select("file_path", "content"),
        process_batch,
        interval,
    )


def summarize_ingest(lake: Lake) -> DataFrame:
    """Count loaded, failed and waiting shards and ingested rows per month and table."""
    status = F.col("status")
    return (
        shard_ledger(lake)
        .read_or_empty(LEDGER_SCHEMA)
        .groupBy("month", "table_name")
        .agg(
            F.count_if(status == OK).alias("shards_loaded"),
            F.count_if(~status.isin(OK, WAITING)).alias("shards_failed"),
            F.count_if(status == WAITING).alias("shards_waiting"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        )
    )


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the downloads as a stream, deferring shards that follow a gap in the sequence."""
    lake = Lake.open(spark, lake_dir)
    ingest_archives(
        lake, Dataset(spark, data_dir).stream("landing_files")
    ).awaitTermination()
    return summarize_ingest(lake)
