"""Tests for skewed snapshots, where a few hot keys account for a large share of the rows."""

import pytest
from pyspark.sql import functions as F

from registry_lake.columns import HASH, SNAPSHOT
from registry_lake.operators.changes import deduplicate
from registry_lake.operators.history import extend_history
from registry_lake.operators.timeline import rebuild_current_state, prune_hot_keys
from registry_lake.plans.gold import rebuild_gold
from registry_lake.sources.tables import Table
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.test_changes import DAYS, KEY, THINGS, make_silver_snapshots

N_KEYS = 2000


@pytest.fixture(scope="module")
def crowded(spark):
    """Generate rows with three hot keys: one with distinct values, one with exact duplicates, and null."""

    def generate_snapshot(day):
        for number in map(str, range(N_KEYS)):
            yield from [
                (number, "A", "X"),
                ("VARIED", number, str(day)),
                ("COPIED", "A", "X"),
            ]
            yield None, number, "X"

    return make_silver_snapshots(spark, *map(generate_snapshot, DAYS))


def test_pruning_balances_partitions_and_matches_deduplication(crowded):
    pruned_df = prune_hot_keys(crowded, KEY)
    partition_sizes = to_sorted_tuples(
        pruned_df.repartition(8, *KEY).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < 1.5 * min(partition_sizes)[0]
    assert_same_rows(pruned_df, deduplicate(crowded, [*KEY, SNAPSHOT]))


def test_pruning_is_noop_for_unskewed_or_empty_input(spark, crowded):
    for df in (deduplicate(crowded, [*KEY, SNAPSHOT]), make_silver_snapshots(spark)):
        assert prune_hot_keys(df, KEY) is df


def test_extend_history_prunes_hot_keys_before_shuffle(capsys, crowded):
    history_df = extend_history(None, crowded, KEY)
    history_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert history_df.count() == N_KEYS + len(DAYS) + 1
    max_hash_df = crowded.filter("id = 'VARIED'").groupBy(SNAPSHOT).agg(F.max(HASH))
    assert to_sorted_tuples(
        history_df.filter("id = 'VARIED'"), "valid_from", HASH
    ) == to_sorted_tuples(max_hash_df)


def test_rebuild_gold_prunes_hot_keys_before_shuffle(
    capsys, monkeypatch, lake, crowded
):
    original_stage = Table.stage

    def explain_and_stage(table, df, **options):
        if table.path == lake.gold(THINGS).path:
            df.explain()
        return original_stage(table, df, **options)

    monkeypatch.setattr(Table, "stage", explain_and_stage)
    version = rebuild_gold(lake, THINGS, crowded)
    assert "row_number(), 1, Partial" in capsys.readouterr().out
    assert version.facts["rows_written"] == N_KEYS + 2 + len(DAYS)
    assert_same_rows(lake.gold(THINGS).read(), rebuild_current_state(crowded, KEY))
