"""Tests for versioned tables with atomic commits, and for the shared scratch folder."""

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from registry_lake.operators.changes import SchemaMismatch
from registry_lake.sources.filesystem import Folder
from registry_lake.sources.scratch import (
    materialize_counted,
    materialized,
    create_scratch_folder,
)
from registry_lake.sources.tables import MissingTableError, Table, UnreadableTableError
from tests.compare import assert_same_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table's folder"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_missing_or_empty_folder_is_treated_as_missing_table(table):
    assert table.read_if_exists() is None
    Path(table.path).mkdir()
    assert table.read_if_exists() is None
    with pytest.raises(MissingTableError):
        table.read()


def test_non_parquet_folder_raises_instead_of_triggering_initial_load(table):
    Path(table.path).mkdir()
    Path(table.path, "notes.txt").write_text("no Parquet here")
    with pytest.raises(UnreadableTableError):
        table.read_if_exists()


def test_reading_version_with_missing_files_raises(spark, table):
    shutil.rmtree(*table.locations(table.overwrite(spark.range(3))))
    with pytest.raises(PySparkException):
        table.read_if_exists()


def test_overwrite_replaces_rows_and_append_adds_rows(spark, table):
    table.append(spark.range(9))
    table.overwrite(spark.range(2))
    assert table.append(spark.range(1, 3)).facts == {"rows_written": 2}
    assert ids(table.read()) == [0, 1, 1, 2]
    with pytest.raises(SchemaMismatch):
        table.append(spark.range(1).toDF("other"))


def test_self_overwrite_preserves_snapshot_isolation(spark, table):
    table.overwrite(spark.range(2))
    original_df = table.read()
    staged = table.stage(original_df.select((F.col("id") + 10).alias("id")))
    assert ids(table.read()) == [0, 1]
    table.publish(staged)
    assert (ids(table.read()), ids(original_df)) == ([10, 11], [0, 1])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "broken").isNull())
        )
    assert ids(table.read()) == [0, 1]


def test_concurrent_commit_is_rejected(spark, table):
    first_version = table.stage(spark.range(1))
    second_version = table.stage(spark.range(5))
    table.publish(first_version)
    with pytest.raises(FileExistsError):
        table.publish(second_version)
    assert ids(table.read()) == [0]


def test_rollback_reverts_one_load_at_a_time(spark, table):
    for size in (1, 2, 3):
        table.overwrite(spark.range(size))
    table.compact(1)
    assert [ids(table.read(table.rollback())) for _ in range(3)] == [[0, 1], [0], []]


def test_compaction_balances_files_and_preserves_rows(spark, table):
    table.overwrite(spark.range(0, 900, 1, 1))
    first_location, _ = table.locations(table.append(spark.range(0, 3, 1, 1)))
    Path(first_location, "stray.csv").write_text("not part of the table")
    original_df = table.read()
    (location,) = table.locations(table.compact(3))
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(location).glob("*.parquet")
    ]
    assert row_counts == [301] * 3
    assert_same_rows(table.read(), original_df)


def test_externally_written_parquet_supports_append_and_rollback(spark, table):
    spark.range(2).write.parquet(table.path)
    table.append(spark.range(2, 3))
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.read(table.rollback())) == [0, 1]


def test_partition_column_type_is_preserved_across_appends(spark, table):
    df = spark.range(2).select(F.format_string("%03d", "id").alias("code"), "id")
    table.overwrite(df, partition_by=["code"])
    table.append(df)
    assert table.read().columns == ["code", "id"]
    assert_same_rows(table.read(), df.union(df))


def test_bucketed_table_round_trips_without_permanent_catalog_entries(spark, tmp_path):
    table = Table(spark, str(tmp_path / "it's 100% odd"))
    table.overwrite(spark.range(50).repartition(4, "id"), bucket_by=["id"], n_buckets=4)
    assert (
        ids(table.read_partitioned(["id"], 4)) == ids(table.read()) == list(range(50))
    )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_expire_removes_only_expired_folders_owned_by_this_application(spark, table):
    oldest = table.overwrite(spark.range(1))
    retained = table.overwrite(spark.range(5))
    table.overwrite(spark.range(2))
    table.append(spark.range(3))
    unpublished = table.stage(spark.range(4))
    other_app_dir = Path(table.path, "_data", "load=of-another-application")
    other_app_dir.mkdir()
    expiry = table.expire([retained])
    assert expiry.removed == sorted(
        table.locations(oldest) + table.locations(unpublished)
    )
    assert not any(Path(location).exists() for location in expiry.removed)
    assert expiry.left == [str(other_app_dir)] and other_app_dir.exists()
    assert (table.read().count(), table.read(retained).count()) == (5, 5)


def test_materialize_writes_to_cluster_checkpoint_dir(spark):
    materialized_df, n_rows = materialize_counted(spark.range(3))
    assert (ids(materialized_df), n_rows) == ([0, 1, 2], 3)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_cleanup_removes_only_temporary_folders(spark, tmp_path):
    with materialized(spark.range(0, 3, 1, 1)) as materialized_df:
        file = Path(urlparse(*materialized_df.inputFiles()).path)
        assert file.exists()
    assert not file.exists()
    with pytest.raises(ValueError):
        Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(sparkContext=Mock(master=master, getCheckpointDir=lambda: None))
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "step")
