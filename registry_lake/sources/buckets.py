"""Read and write Parquet folders bucketed by a key, so joins on that key avoid a shuffle.

Spark only gets bucketing metadata from its catalog. A folder is therefore registered as an external
table just long enough to be written or opened; dropping an external table keeps its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from registry_lake.sources.filesystem import Folder


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], n_buckets: int
) -> None:
    """Write a new bucketed folder. Input already partitioned by key yields one file per bucket."""
    location = Folder(df.sparkSession, path).absolute
    with _temp_catalog_table(df.sparkSession) as table_name:
        df.write.bucketBy(n_buckets, *key).saveAsTable(
            table_name, format="parquet", path=location
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` with the same key and bucket count."""
    columns_ddl = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )
    bucket_columns = ", ".join(f"`{name}`" for name in key)
    location = Folder(spark, path).absolute.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
            f"CLUSTERED BY ({bucket_columns}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"registry_lake_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
