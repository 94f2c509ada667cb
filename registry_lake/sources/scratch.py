"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from registry_lake.sources.filesystem import Folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="registry-lake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).create_temporary(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to Parquet in the shared folder and return the stored copy.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    actual size statistics, so the copy is broadcast only when it is small. A large copy uses a
    shuffle join, where adaptive query execution can split skewed partitions.
    """
    return _checkpoint_to_parquet(
        create_scratch_folder(rows.sparkSession, "step"), rows
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on context exit, for long-running jobs."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    try:
        yield _checkpoint_to_parquet(folder, rows)
    finally:
        Folder(rows.sparkSession, folder).remove_temporary()


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.count("*").alias("n_rows"))
    )
    return materialized_df, observation.get["n_rows"]


def _checkpoint_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
