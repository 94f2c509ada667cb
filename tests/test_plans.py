"""Tests for physical plan properties that affect scalability: scans, shuffles and codegen size."""

import re
from dataclasses import replace

import pytest

from registry_lake import ESTABLISHMENTS, MUNICIPALITIES, Dataset, Lake
from registry_lake.columns import HASH, SNAPSHOT
from registry_lake.operators.changes import classify_changes, upsert
from registry_lake.operators.history import extend_history
from registry_lake.operators.timeline import (
    FEW_ROWS,
    rebuild_current_state,
    deduplicate_snapshots,
)
from registry_lake.plans.gold import load_snapshot
from registry_lake.plans.labels import classify_establishments, label_changes
from registry_lake.quality.records import add_tax_id_verdict
from registry_lake.reports.activities import unfold_activities
from registry_lake.reports.companies import find_shared_addresses, summarize_companies
from registry_lake.reports.estimates import find_frequent_emails
from registry_lake.reports.offices import count_offices
from registry_lake.reports.states import tabulate_statuses
from registry_lake.reports.stored import REPORTS, StoredGold
from registry_lake.sources.scratch import materialize
from registry_lake.sources.tables import Table
from tests.samples import DAYS, with_delivery_metadata, make_establishment, write_tables

KEY = ESTABLISHMENTS.key
N_BUCKETS = 3


@pytest.fixture(scope="module")
def data(spark, folder):
    return Dataset(spark, folder("sf0.001"))


@pytest.fixture(scope="module")
def loaded(spark, data):
    lake = Lake.open(spark)
    for spec in (replace(ESTABLISHMENTS, gold_buckets=N_BUCKETS), MUNICIPALITIES):
        load_snapshot(lake, spec, data.silver(spec), data.snapshots()[0])
    return lake


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan_text, re.MULTILINE))


def columns_read(plan_text):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_cleaning_uses_no_shuffle_or_python_udf(plan, data):
    assert not re.search("Exchange|Python|Arrow", plan(data.silver()))


def test_unused_columns_are_pruned_before_cleaning(plan, data):
    assert columns_read(plan(find_frequent_emails(data.silver()))) == [
        {"email", SNAPSHOT}
    ]


def test_deriving_gold_from_snapshots_uses_one_scan_and_two_shuffles(plan, data):
    plan_text = plan(data.gold())
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 2)
    assert "row_number(), 1, Partial" in plan_text


def test_creating_or_extending_history_uses_one_shuffle_and_one_sort(plan, data):
    initial_df = extend_history(None, data.silver(), KEY)
    for history_df in (
        initial_df,
        extend_history(materialize(initial_df), data.silver(), KEY),
    ):
        plan_text = plan(history_df)
        assert (
            count_plan_nodes(plan_text, "Exchange"),
            count_plan_nodes(plan_text, "Sort"),
        ) == (1, 1)


def test_report_on_derived_gold_shuffles_only_required_columns(plan, data):
    for report in (
        tabulate_statuses,
        summarize_companies,
        find_shared_addresses,
        unfold_activities,
    ):
        shuffle_inputs = " ".join(
            re.findall(r"\) Exchange\nInput (.*)", plan(report(data.gold())))
        )
        assert HASH in shuffle_inputs and not re.search(
            "packed|complemento", shuffle_inputs
        )


def test_change_detection_reads_only_gold_keys_and_hashes(plan, data, loaded):
    classified_df = classify_changes(
        data.silver(), loaded.read_gold(ESTABLISHMENTS), KEY
    )
    assert {*KEY, HASH} in columns_read(plan(classified_df))


def test_change_detection_baseline_uses_one_shuffle_and_one_sort(
    plan, data, lake, monkeypatch
):
    staged_dfs, original_stage = {}, Table.stage

    def spy_stage(table, df, **options):
        staged_dfs[table.path] = df
        return original_stage(table, df, **options)

    monkeypatch.setattr(Table, "stage", spy_stage)
    classify_establishments(data.spark, data.folder, lake.root)
    plan_text = plan(staged_dfs[lake.gold(ESTABLISHMENTS).path])
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Sort"),
    ) == (1, 1)


def test_upsert_deduplicates_hot_keys_map_side_and_shuffles_each_input_once(
    plan, data, loaded
):
    plan_text = plan(
        upsert(loaded.read_gold(ESTABLISHMENTS), data.silver().drop(SNAPSHOT), KEY)
    )
    assert count_plan_nodes(plan_text, "Exchange") == 2
    assert "row_number(), 1, Partial" in plan_text


def test_bucketed_gold_is_not_shuffled(plan, data, loaded):
    gold = loaded.gold(ESTABLISHMENTS).read_partitioned(KEY, N_BUCKETS)
    plan_text = plan(upsert(gold, data.silver().drop(SNAPSHOT), KEY, N_BUCKETS))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan_text)
    assert "Bucketed: true" in plan_text
    assert shuffle_inputs and not any(
        "sys_last_seen" in columns for columns in shuffle_inputs
    )


def test_change_detection_does_not_shuffle_bucketed_gold_after_compaction(
    spark, plan, data, loaded
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    gold = Lake(session, loaded.root).gold(ESTABLISHMENTS)
    gold.compact(1)
    plan_text = plan(
        label_changes(gold, Dataset(session, data.folder).silver(), ESTABLISHMENTS)
    )
    assert (
        "Bucketed: true" in plan_text and count_plan_nodes(plan_text, "Exchange") == 1
    )


def test_published_report_reads_only_required_columns_of_stored_gold(plan, loaded):
    plan_text = plan(REPORTS["status_by_state"](StoredGold(loaded)))
    assert columns_read(plan_text) == [
        {"uf", "identificador_matriz_filial", "situacao_cadastral"}
    ]
    assert "sha2" not in plan_text


def test_office_report_pushes_down_filters_and_prunes_columns(plan, loaded):
    plan_text = plan(
        count_offices(
            loaded.read_gold(ESTABLISHMENTS), loaded.read_gold(MUNICIPALITIES)
        )
    )
    assert "EqualTo(situacao_cadastral,ATIVA)" in plan_text
    assert "EqualTo(txtmunicipio,SAO PAULO)" in plan_text
    assert sorted(map(len, columns_read(plan_text))) == [2, 3]


def test_codegen_methods_stay_below_jit_size_limit(spark, capsys, data, loaded):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    silver = Dataset(session, data.folder).silver()
    gold = Lake(session, loaded.root).gold(ESTABLISHMENTS).read()
    for df in (
        rebuild_current_state(silver, KEY),
        deduplicate_snapshots(silver, KEY),
        upsert(gold, silver.drop(SNAPSHOT), KEY),
        add_tax_id_verdict(silver.select(*KEY)),
    ):
        df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_hot_key_deduplication_codegen_stays_below_jit_size_limit(
    spark, capsys, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates = [with_delivery_metadata(make_establishment(), DAYS[0])] * (
        FEW_ROWS + 1
    )
    silver = Dataset(
        session, write_tables(tmp_path, establishments=duplicates)
    ).silver()
    extend_history(None, silver.filter(silver[SNAPSHOT] <= DAYS[0]), KEY).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_by_snapshot_temporarily_sets_min_partitions_unless_already_configured(
    spark, data
):
    session = spark.newSession()
    conf_key = "spark.sql.files.minPartitionNum"
    with Dataset(session, data.folder).by_snapshot() as snapshots:
        assert (
            int(session.conf.get(conf_key))
            == len(snapshots) * spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, "3")
    with Dataset(session, data.folder).by_snapshot():
        assert session.conf.get(conf_key) == "3"
    assert session.conf.get(conf_key) == "3"
