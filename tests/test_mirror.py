"""Tests for the mirror job's source scan count and the rows each run quarantines."""

import pytest
from pyspark.sql import DataFrameWriter

from registry_lake import Run
from registry_lake.columns import SNAPSHOT
from registry_lake.plans.history import OutOfOrderSnapshot, gold_sync_with_deletes
from tests.compare import to_sorted_tuples
from tests.samples import DAYS, with_delivery_metadata, make_establishment, write_tables

# Synthetic company IDs (CNPJ roots) for each snapshot.
ROOTS = [["1", "2", None, None], ["1", "1", ""], [None], ["2", None]]
EXPECTED_QUARANTINED = [
    (None, DAYS[0]),
    (None, DAYS[0]),
    (None, DAYS[2]),
    (None, DAYS[3]),
]


@pytest.fixture
def sync(spark, lake, tmp_path):
    def run_sync(snapshot_dates):
        rows = [
            with_delivery_metadata(make_establishment(root), day)
            for day, roots in zip(DAYS, ROOTS, strict=True)
            for root in roots
            if day in snapshot_dates
        ]
        data_dir = write_tables(tmp_path / "data", establishments=rows)
        return gold_sync_with_deletes(spark, data_dir, lake.root)

    return run_sync


@pytest.fixture
def quarantine(lake):
    return lake.table("quarantine", "establishments_keys")


@pytest.fixture
def scans(monkeypatch, tmp_path):
    """Record the output path of each Parquet write that scans the source data."""
    output_paths = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        if any(
            str(tmp_path / "data") in input_file
            for input_file in writer._df.inputFiles()
        ):
            output_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return output_paths


def test_finds_null_keys_across_snapshots_in_single_scan(sync, scans):
    sync(DAYS)
    assert len(scans) == len(DAYS) + 1
    scans.clear()
    sync(DAYS)
    assert len(scans) == 1


def test_each_run_quarantines_its_own_rows_including_duplicates(sync, quarantine):
    assert to_sorted_tuples(sync(DAYS), "cnpj_basico", "first_seen", "deleted_on") == [
        ("", DAYS[1], DAYS[2]),
        ("1", DAYS[0], DAYS[2]),
        ("2", DAYS[0], None),
    ]
    assert (
        to_sorted_tuples(quarantine.read(), "cnpj_basico", SNAPSHOT)
        == EXPECTED_QUARANTINED
    )
    versions = [quarantine.written_by(Run.of_snapshot(day).id) for day in DAYS]
    assert [version.facts["rows_written"] for version in versions] == [2, 0, 1, 1]


def test_rerun_backfills_unpublished_quarantine_rows(sync, quarantine):
    sync(DAYS[:3])
    quarantine.rollback()
    sync(DAYS)
    assert (
        to_sorted_tuples(quarantine.read(), "cnpj_basico", SNAPSHOT)
        == EXPECTED_QUARANTINED
    )


def test_rejected_snapshot_adds_no_quarantine_rows(sync, quarantine):
    sync(DAYS[3:])
    with pytest.raises(OutOfOrderSnapshot):
        sync(DAYS)
    assert (
        to_sorted_tuples(quarantine.read(), "cnpj_basico", SNAPSHOT)
        == EXPECTED_QUARANTINED[3:]
    )


def test_empty_input_leaves_mirror_and_quarantine_empty(sync, quarantine):
    assert sync([]).isEmpty() and quarantine.read().isEmpty()
