"""Tests for the monthly job's failure handling, recovery and CLI."""

from datetime import datetime
from pathlib import Path

import pytest

from registry_lake import ESTABLISHMENTS, MUNICIPALITIES, REGISTRY, Run, refresh
from registry_lake.cli import main
from registry_lake.columns import LABEL, LAST_SEEN, NEW, UNCHANGED, UPDATED
from registry_lake.operators.timeline import rebuild_current_state
from registry_lake.plans import monthly
from registry_lake.plans.bronze import (
    InvalidShards,
    NoSnapshotAvailable,
    list_shards,
    select_snapshot,
)
from registry_lake.plans.housekeeping import expire_old_versions
from registry_lake.plans.labels import label_silver
from registry_lake.plans.silver import build_silver
from registry_lake.reports.stored import REPORTS
from registry_lake.sources.landing import LandingFolder
from registry_lake.sources.tables import UnreadableTableError
from tests.compare import assert_same_rows, to_records, to_sorted_tuples
from tests.samples import make_establishment, make_csv_archive, write_files

JANUARY = {
    "2026-01/Municipios0.zip": make_csv_archive(
        ("1", "one"), ("2", "two"), ("x", "no code")
    )
}
FEBRUARY = {
    "2026-02/Municipios0.zip": make_csv_archive(
        ("1", "one"), ("2", "deux"), ("x", "no code")
    )
}


@pytest.fixture
def load(spark, lake, tmp_path):
    """Return a function that writes landing files and refreshes only the municipalities table."""

    def run_refresh(month, files=(), **options):
        landing = write_files(tmp_path / "landing", dict(files))
        return to_records(
            refresh(spark, landing, lake.root, month, specs=[MUNICIPALITIES], **options)
        )

    return run_refresh


def names(lake):
    return [
        name
        for (name,) in to_sorted_tuples(lake.read_gold(MUNICIPALITIES), "txtmunicipio")
    ]


@pytest.mark.parametrize(
    ("files", "chosen"),
    [
        (["2026-02/Estabelecimentos1.zip", "2026-01/Estabelecimentos0.zip"], "2026-01"),
        (["2026-02/Municipios.zip", "2026-01/Estabelecimentos0.zip"], "2026-02"),
        (["2025-12/Municipios0.zip", "2026-03/Municipios0.zip"], "2025-12"),
    ],
)
def test_snapshot_month_selection(spark, tmp_path, files, chosen):
    landing = LandingFolder(spark, write_files(tmp_path, dict.fromkeys(files, b"")))
    shards = list_shards(landing, REGISTRY, Run.of_month("2026-02").months_back(2))
    assert select_snapshot(shards).month == chosen


def test_run_without_recent_snapshot_fails_and_writes_nothing(lake, load):
    with pytest.raises(NoSnapshotAvailable):
        load("2026-04", JANUARY)
    assert not Path(lake.root).exists()


def test_invalid_and_skipped_shards_are_logged_and_valid_shards_overwrite_bronze(
    lake, load
):
    load("2026-01", JANUARY, stop_after="bronze")
    shards = [
        b"",
        make_csv_archive(("3", "three"), ("3", "three")),
        make_csv_archive("abc"),
        None,
        make_csv_archive("45"),
    ]
    files = {
        f"2026-02/Municipios{n}.zip": shard
        for n, shard in enumerate(shards)
        if shard is not None
    }
    with pytest.raises(InvalidShards):
        load("2026-02", files, on_error="fail")
    assert lake.bronze(MUNICIPALITIES).read().count() == 3

    (summary,) = load("2026-02")
    assert (summary["shards_loaded"], summary["shards_failed"], summary["n_new"]) == (
        1,
        2,
        1,
    )
    assert to_sorted_tuples(lake.bronze(MUNICIPALITIES).read()) == [("3", "three")] * 2
    assert to_sorted_tuples(
        lake.shard_log(MUNICIPALITIES).read(), "shard_number", "status", "n_rows"
    ) == [
        (0, "unreadable", 0),
        (1, "ok", 2),
        (2, "wrong_width", 0),
        (4, "not_selected", 0),
    ]


def test_gold_stays_readable_after_each_stage_and_completed_runs_are_skipped(
    lake, load
):
    load("2026-01", JANUARY | FEBRUARY)
    for stage in ("bronze", "silver", "labels", "gold_files"):
        assert load("2026-02", stop_after=stage) == []
        assert names(lake) == ["NO CODE", "ONE", "TWO"]
    labels = to_sorted_tuples(lake.labels(MUNICIPALITIES).read(), "idmunicipio", LABEL)
    assert labels == [(1, UNCHANGED), (2, UPDATED), (None, NEW)]

    assert load("2026-02") == load("2026-02")
    load("2026-01")
    assert names(lake) == ["DEUX", "NO CODE", "NO CODE", "ONE"]
    assert to_sorted_tuples(lake.run_log().read(), "requested_month") == [
        ("2026-01",),
        ("2026-02",),
    ]
    rebuilt_df = rebuild_current_state(
        lake.read_snapshots(MUNICIPALITIES), MUNICIPALITIES.key
    )
    assert_same_rows(rebuilt_df, lake.gold(MUNICIPALITIES).read())


def test_failed_stage_blocks_downstream_stages(lake, load, monkeypatch):
    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(monthly, "label_silver", raise_connection_error)
        load("2026-01", JANUARY)
    assert lake.gold(MUNICIPALITIES).current() is None
    assert load("2026-01")[0]["gold_rows"] == 3
    assert lake.silver(MUNICIPALITIES).current().number == 1


def test_rolled_back_month_can_be_reloaded(lake, load):
    load("2026-01", JANUARY | FEBRUARY)
    load("2026-02")
    for _ in range(2):
        lake.gold(MUNICIPALITIES).rollback()
    load("2026-02")
    assert names(lake) == ["DEUX", "NO CODE", "ONE"]


def test_rerun_with_new_run_time_ingests_late_arriving_shards(lake, load):
    load("2026-01", JANUARY)
    late_files = {"2026-01/Municipios1.zip": make_csv_archive(("3", "three"))}
    load("2026-01", late_files, run_time=datetime(2026, 1, 9))
    assert names(lake) == ["NO CODE", "NO CODE", "ONE", "THREE", "TWO"]


def test_month_without_valid_shards_does_not_reapply_backfilled_month(lake, load):
    load("2026-02", {"2026-02/Municipios0.zip": make_csv_archive(("1", "new"))})
    load("2026-01", {"2026-01/Municipios0.zip": make_csv_archive(("1", "old"))})
    expire_old_versions(lake, keep_runs=1)
    (summary,) = load("2026-03", {"2026-03/Municipios0.zip": b""})
    assert (summary["shards_failed"], summary["bronze_rows"], summary["n_updated"]) == (
        1,
        1,
        0,
    )
    assert names(lake) == ["NEW"]


def test_run_lists_landing_folder_once_and_respects_silver_file_count(
    lake, load, monkeypatch
):
    calls, list_files = [], LandingFolder.files
    monkeypatch.setattr(
        LandingFolder, "files", lambda *args: calls.append(args) or list_files(*args)
    )
    archive = make_csv_archive(*((str(number), "a") for number in range(30)))
    load(
        "2026-01",
        {"2026-01/Municipios0.zip": archive},
        silver_files=5,
        stop_after="silver",
    )
    assert len(calls) == 1
    assert len(lake.silver(MUNICIPALITIES).read().inputFiles()) == 5


def test_version_expiry_preserves_one_rollback_and_retained_snapshots(lake, load):
    load("2026-01", JANUARY | FEBRUARY)
    load("2026-02")
    load("2026-03")
    gold = lake.gold(MUNICIPALITIES)
    gold.stage(gold.read())
    layers = [Path(folder).parts[-4] for folder in expire_old_versions(lake).removed]
    assert layers == ["bronze", "silver", "labels", "gold", "gold"]
    assert expire_old_versions(lake).removed == []
    assert lake.read_snapshots(MUNICIPALITIES).count() == 6
    gold.rollback()
    assert names(lake) == ["DEUX", "NO CODE", "NO CODE", "ONE"]
    with pytest.raises(UnreadableTableError, match="expired"):
        gold.rollback()


def test_refresh_upserts_into_plain_parquet_gold_table(spark, lake, load, tmp_path):
    landing = write_files(tmp_path / "landing", JANUARY | FEBRUARY)
    refresh(spark, landing, str(tmp_path / "old"), "2026-01", specs=[MUNICIPALITIES])
    legacy_df = spark.read.parquet(f"{tmp_path}/old/gold/municipalities/_data/*").drop(
        LAST_SEEN
    )
    legacy_df.withColumnRenamed("idmunicipio", "idMunicipio").write.parquet(
        lake.gold(MUNICIPALITIES).path
    )
    (summary,) = load("2026-02")
    assert (summary["n_new"], summary["n_updated"], summary["gold_rows"]) == (1, 1, 4)


def test_corrupt_gold_fails_run_instead_of_triggering_initial_load(lake, load):
    load("2026-01", JANUARY | FEBRUARY)
    gold = lake.gold(MUNICIPALITIES)
    for file in Path(*gold.locations()).glob("*.parquet"):
        file.write_bytes(b"damage made up for the test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load("2026-02")
    assert gold.current().number == 1


def test_tables_without_input_are_skipped(lake):
    build_silver(lake, ESTABLISHMENTS, Run.of_month("2026-01"))
    label_silver(lake, ESTABLISHMENTS)
    assert not Path(lake.root).exists()


def test_silver_file_count_is_configurable(spark, lake):
    raw_df = spark.range(0, 30, 1, 1).selectExpr(
        "string(id) AS idmunicipio", "'a' AS txtmunicipio"
    )
    lake.bronze(MUNICIPALITIES).overwrite(raw_df)
    build_silver(lake, MUNICIPALITIES, Run.of_month("2026-01"), n_files=5)
    assert len(lake.silver(MUNICIPALITIES).read().inputFiles()) == 5


def test_cli_end_to_end_from_refresh_to_rollback(lake, tmp_path, capsys):
    def run_cli(*args):
        assert main([*args, "--lake", lake.root]) == 0
        return capsys.readouterr().out.replace(" ", "")

    branches = [
        make_establishment(cnpj_ordem=n, identificador_matriz_filial="2") for n in "23"
    ]
    files = {
        "2026-01/Estabelecimentos0.zip": make_csv_archive(
            make_establishment(), *branches
        ),
        "2026-01/Municipios.zip": make_csv_archive(("7107", "Sao Paulo")),
    }
    landing = write_files(tmp_path / "landing", files)
    summary = run_cli(
        "refresh", "--landing", landing, "--month", "2026-02", "--gold-buckets", "2"
    )
    assert "|2026-02|establishments|2026-01|1|0|3|3|0|3|" in summary
    run_cli("compact", "--table", "establishments", "--files", "1")
    assert len(list(Path(lake.gold(ESTABLISHMENTS).path, "_data").iterdir())) == 2
    run_cli("clean")
    assert len(list(Path(lake.gold(ESTABLISHMENTS).path, "_data").iterdir())) == 1
    assert "|7107|SAOPAULO|1|2|1|" in run_cli("publish", "--reports", *REPORTS)
    assert "'n_new':3" in run_cli("versions", "--table", "establishments")
    assert {"|SIM|1|", "|NAO|2|"} < set(run_cli("report").splitlines())
    run_cli("rollback", "--table", "establishments")
    assert "SIM" not in run_cli("report")


def test_cli_runs_named_job_and_persists_its_tables(spark, lake, folder, tmp_path):
    output = str(tmp_path / "result")
    path_args = ["--data", folder("sf0.001"), "--lake", lake.root, "--output", output]
    assert main(["run", "cnpj_validation", *path_args]) == 0
    invalid_df = spark.read.parquet(output).filter("verdict <> 'valid'")
    quarantined_df = lake.table("quarantine", "tax_ids").read()
    counts = to_sorted_tuples(quarantined_df.groupBy("verdict").count())
    assert counts and counts == to_sorted_tuples(
        invalid_df.groupBy("verdict").sum("n_rows")
    )


def test_cli_reports_errors_via_exit_code(lake, tmp_path):
    refresh_args = ["refresh", "--landing", str(tmp_path), "--lake", lake.root]
    assert main(refresh_args) == 1
    assert main(["report", "--lake", lake.root]) == 1
    assert main(["publish", "--lake", lake.root]) == 1
    with pytest.raises(SystemExit):
        main([*refresh_args, "--month", "March"])
