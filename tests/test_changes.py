"""Tests for change classification, deduplication and snapshot merges on a three-column table."""

from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from registry_lake import Run, TableSpec
from registry_lake.columns import (
    HASH,
    IMPORTED_AT,
    LABEL,
    LAST_SEEN,
    NEW,
    SNAPSHOT,
    UNCHANGED,
    UPDATED,
    UPDATED_AT,
)
from registry_lake.dataset import clean_snapshots
from registry_lake.operators.changes import (
    SchemaMismatch,
    apply_updates,
    classify_changes,
    deduplicate,
    split_changes,
    upsert,
)
from registry_lake.operators.timeline import rebuild_current_state
from registry_lake.plans.gold import append_new_keys, load_snapshot, rebuild_gold
from registry_lake.plans.history import (
    OutOfOrderSnapshot,
    add_to_history,
    rebuild_history,
    sync_mirror,
)
from registry_lake.sources.literals import create_literal_df
from tests import by_hand
from tests.compare import assert_same_rows, to_sorted_tuples

THINGS = TableSpec("things", "Things", ("id", "a", "b"), ("id",))
KEY = THINGS.key
DAYS = JANUARY, FEBRUARY, MARCH = [date(2026, month, 5) for month in (1, 2, 3)]
T1, T2, T3 = (Run.of_snapshot(day).time for day in DAYS)


def make_silver_snapshots(spark, *snapshots):
    rows = [(*row, day) for day, snapshot in zip(DAYS, snapshots) for row in snapshot]
    return clean_snapshots(
        create_literal_df(spark, rows, f"{THINGS.raw_schema}, {SNAPSHOT} date"), THINGS
    )


@pytest.fixture
def target(spark):
    base_rows = [
        (key, "A", "X") for key in ("SAME", "CHANGED", "CLEARED", "GONE", None)
    ]
    return upsert(
        None,
        make_silver_snapshots(spark, [*base_rows, ("MOVED", "A", None)]).drop(SNAPSHOT),
        KEY,
    ).drop(LABEL)


@pytest.fixture
def snapshot(spark):
    rows = [("same", " a ", "x"), ("CHANGED", "B", "X"), ("CLEARED", "A", None)]
    rows += [
        ("MOVED", None, "A"),
        ("NEW", "A", "X"),
        ("NEW", "A", "X"),
        (None, "A", "X"),
    ]
    return make_silver_snapshots(spark, [], rows).drop(SNAPSHOT)


def test_classify_changes_labels_every_row(snapshot, target):
    assert to_sorted_tuples(classify_changes(snapshot, target, KEY), "id", LABEL) == [
        ("CHANGED", UPDATED),
        ("CLEARED", UPDATED),
        ("MOVED", UNCHANGED),
        ("NEW", NEW),
        ("NEW", NEW),
        ("SAME", UNCHANGED),
        (None, NEW),
    ]


def test_rows_are_new_without_target_and_reclassifying_replaces_labels(
    snapshot, target
):
    labeled_df = classify_changes(snapshot, None, KEY)
    assert to_sorted_tuples(labeled_df, LABEL) == [(NEW,)] * 7
    assert_same_rows(
        classify_changes(labeled_df, target, KEY),
        classify_changes(snapshot, target, KEY),
    )


def test_upsert_updates_inserts_and_sets_timestamps_without_deleting(snapshot, target):
    assert to_sorted_tuples(
        upsert(target, snapshot, KEY), "id", "a", "b", IMPORTED_AT, UPDATED_AT
    ) == [
        ("CHANGED", "B", "X", T2, T2),
        ("CLEARED", "A", "X", T2, T2),
        ("GONE", "A", "X", T1, None),
        ("MOVED", "A", None, T1, None),
        ("NEW", "A", "X", T2, None),
        ("SAME", "A", "X", T1, None),
        (None, "A", "X", T1, None),
        (None, "A", "X", T2, None),
    ]


def test_single_join_upsert_matches_separate_update_and_insert(snapshot, target):
    inserts_df, updates_df = split_changes(
        deduplicate(classify_changes(snapshot, target, KEY), KEY)
    )
    expected_df = (
        apply_updates(target, updates_df, KEY)
        .drop(LABEL, LAST_SEEN)
        .unionByName(inserts_df)
    )
    assert_same_rows(upsert(target, snapshot, KEY).drop(LABEL, LAST_SEEN), expected_df)


def test_deduplicate_keeps_max_hash_unless_ordering_is_given(spark):
    df = make_silver_snapshots(spark, [("1", letter, None) for letter in "ABCDE"])
    assert to_sorted_tuples(deduplicate(df, KEY), HASH) == [
        max(to_sorted_tuples(df, HASH))
    ]
    assert to_sorted_tuples(deduplicate(df, KEY, [F.asc("a")]), "a") == [("A",)]


def test_upsert_rejects_schema_mismatch(snapshot, target):
    int_literal = F.lit(1)
    for mismatched_df in (
        snapshot.drop("b"),
        *(snapshot.withColumn(name, int_literal) for name in "bc"),
    ):
        with pytest.raises(SchemaMismatch):
            upsert(target, mismatched_df, KEY)


ROWS = st.tuples(
    *(st.sampled_from([*values, None]) for values in (["1", ""], "AB", ["A", ""]))
)


def content(row):
    """Return the key and hashed values, which must be unique per snapshot to avoid deduplication ties."""
    return row[0], tuple(value for value in row if value is not None)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(ROWS, min_size=2, max_size=6, unique_by=content),
        min_size=3,
        max_size=3,
    )
)
def test_incremental_upserts_and_full_rebuild_match_python_reference(spark, snapshots):
    silver_df = make_silver_snapshots(spark, *snapshots)
    gold_df = None
    expected = []
    for day, rows in zip(DAYS, snapshots, strict=True):
        gold_df = upsert(
            gold_df, silver_df.filter(F.col(SNAPSHOT) == day).drop(SNAPSHOT), KEY
        )
        run_time = Run.of_snapshot(day).time
        cleaned = [
            by_hand.clean(dict(zip(THINGS.columns, row)), THINGS, run_time)
            for row in rows
        ]
        by_hand.upsert(expected, cleaned, KEY)
    incremental_result = gold_df.drop(LABEL).toArrow()
    assert_same_rows(incremental_result.drop_columns(LAST_SEEN), expected)
    assert_same_rows(rebuild_current_state(silver_df, KEY), incremental_result)


def test_late_snapshot_counts_and_skips_superseded_rows(spark, lake):
    initial_rows = [("1", "A", "X"), ("2", "A", "X")]
    late_rows = [(key, "LATE", "X") for key in "123"]
    silver_df = make_silver_snapshots(spark, initial_rows, late_rows, initial_rows[:1])
    for day in (JANUARY, MARCH, FEBRUARY):
        metrics = load_snapshot(lake, THINGS, silver_df, day).facts
    assert (metrics["n_superseded"], metrics["n_updated"], metrics["n_new"]) == (
        1,
        1,
        1,
    )
    assert to_sorted_tuples(lake.read_gold(THINGS), "id", "a") == [
        ("1", "A"),
        ("2", "LATE"),
        ("3", "LATE"),
    ]


def test_load_snapshot_is_idempotent(spark, lake):
    silver_df = make_silver_snapshots(spark, [(None, "A", "X")])
    assert [
        load_snapshot(lake, THINGS, silver_df, JANUARY).number for _ in range(2)
    ] == [1, 1]


def test_gold_bucketing_persists_once_enabled(spark, lake):
    keys = [*map(str, range(40)), None]
    silver_df = make_silver_snapshots(
        spark, *([(key, value, None) for key in keys] for value in "ABC")
    )
    load_snapshot(lake, THINGS, silver_df, JANUARY)
    load_snapshot(lake, replace(THINGS, gold_buckets=3), silver_df, FEBRUARY)
    version = load_snapshot(lake, THINGS, silver_df, MARCH)
    assert (version.n_buckets, len(lake.read_gold(THINGS).inputFiles())) == (3, 3)
    assert (version.facts["n_updated"], version.facts["n_new"]) == (40, 1)
    assert_same_rows(lake.gold(THINGS).read(), rebuild_current_state(silver_df, KEY))


def test_rebuild_gold_applies_updates_deduplicates_and_keeps_one_null_key_per_snapshot(
    spark, lake
):
    assert (
        rebuild_gold(lake, THINGS, make_silver_snapshots(spark)).facts["rows_written"]
        == 0
    )
    january_rows = [
        ("1", "A", "X"),
        ("1", "A", "X"),
        ("", None, None),
        (None, "A", "X"),
        (None, "A", "X"),
    ]
    rebuild_gold(
        lake,
        THINGS,
        make_silver_snapshots(
            spark, january_rows, [("1", "B", None), (None, "B", None)]
        ),
    )
    assert to_sorted_tuples(
        lake.gold(THINGS).read(), "id", "a", "b", UPDATED_AT, LAST_SEEN
    ) == [
        ("", None, None, None, T1),
        ("1", "B", "X", T2, T2),
        (None, "A", "X", None, T1),
        (None, "B", None, None, T2),
    ]


def test_append_new_keys_preserves_existing_files(lake, snapshot, target):
    lake.gold(THINGS).overwrite(target)
    existing_files = set(lake.read_gold(THINGS).inputFiles())
    assert append_new_keys(lake, THINGS, snapshot).facts["rows_written"] == 2
    assert existing_files < set(lake.read_gold(THINGS).inputFiles())


@pytest.mark.parametrize("merge", [add_to_history, sync_mirror])
def test_merge_is_idempotent_and_rejects_out_of_order_snapshots(spark, lake, merge):
    silver_df = make_silver_snapshots(
        spark, [("1", "A", "X"), ("2", "A", "X")], [("1", "B", None), (None, "A", "X")]
    )
    merge(lake, THINGS, silver_df, JANUARY)
    first_result_df = merge(lake, THINGS, silver_df, FEBRUARY).read()
    assert_same_rows(merge(lake, THINGS, silver_df, FEBRUARY).read(), first_result_df)
    with pytest.raises(OutOfOrderSnapshot):
        merge(lake, THINGS, silver_df, JANUARY)


def test_history_ignores_null_keys_duplicates_and_missing_rows(spark, lake):
    january_rows = [
        ("1", "A", "X"),
        ("1", "A", "X"),
        ("2", "A", None),
        ("", None, None),
        (None, "A", "X"),
    ]
    march_rows = [("1", "A", "X"), ("1", "A", "X"), ("2", None, "A"), (None, "B", "X")]
    silver_df = make_silver_snapshots(
        spark, january_rows, [("1", "B", None)], march_rows
    )
    rebuild_history(lake, THINGS, silver_df, FEBRUARY)
    history_df = add_to_history(lake, THINGS, silver_df, MARCH).read()
    assert to_sorted_tuples(
        history_df, "id", "version", "a", "b", "valid_from", "valid_to"
    ) == [
        ("", 1, None, None, JANUARY, None),
        ("1", 1, "A", "X", JANUARY, FEBRUARY),
        ("1", 2, "B", None, FEBRUARY, MARCH),
        ("1", 3, "A", "X", MARCH, None),
        ("2", 1, "A", None, JANUARY, None),
    ]


def test_redelivered_snapshot_with_changed_values_adds_history_version(spark, lake):
    for first_value, second_value in ("AB", "BA"):
        silver_df = make_silver_snapshots(
            spark, [("1", first_value, "X"), ("2", second_value, "X")]
        )
        history_df = add_to_history(lake, THINGS, silver_df, JANUARY).read()
    assert to_sorted_tuples(history_df, "id", "version", "a", "valid_to") == [
        ("1", 1, "A", JANUARY),
        ("1", 2, "B", None),
        ("2", 1, "B", JANUARY),
        ("2", 2, "A", None),
    ]


def test_sync_mirror_quarantines_null_keys_once(spark, lake):
    for _ in range(2):
        sync_mirror(
            lake,
            THINGS,
            make_silver_snapshots(spark, [("1", "A", "X"), (None, "B", "X")]),
            JANUARY,
        )
    assert to_sorted_tuples(
        lake.table("quarantine", "things_keys").read(), "id", "a"
    ) == [(None, "B")]
