"""Silver layer: standardise bronze rows and add a row hash."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.lake import Lake, Run
from registry_lake.operators.standardize import standardize
from registry_lake.registry import ESTABLISHMENTS, MUNICIPALITIES
from registry_lake.spec import TableSpec


def build_silver(
    lake: Lake, spec: TableSpec, run: Run, n_files: int | None = None
) -> None:
    """Overwrite the silver table with standardised bronze rows, if the bronze table exists.

    No shuffle occurs unless ``n_files`` is set, which repartitions the output into that many
    evenly sized files.
    """
    bronze = lake.bronze(spec)
    silver = lake.silver(spec)
    source = bronze.current()
    if source is None:
        return
    if silver.is_from(run.id) and silver.current().facts["bronze"] == source.folders:
        return
    df = standardize(bronze.read(source), spec, F.lit(run.time))
    silver.overwrite(
        df.repartition(n_files) if n_files else df,
        run_id=run.id,
        facts={"bronze": source.folders, "day": run.time.date().isoformat()},
    )


def silver_establishments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Standardise the raw establishments of every snapshot and write them to silver."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    return _write_all_snapshots(dataset, lake, ESTABLISHMENTS)


def silver_municipalities(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Standardise the raw municipalities of every snapshot and write them to silver."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    return _write_all_snapshots(dataset, lake, MUNICIPALITIES)


def _write_all_snapshots(dataset: Dataset, lake: Lake, spec: TableSpec) -> DataFrame:
    table = lake.table("silver", f"{spec.name}_snapshots")
    return table.read(table.overwrite(dataset.silver(spec)))
