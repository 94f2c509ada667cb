"""Tests that streaming output is unaffected by arrival order, batching and mid-batch crashes."""

import random
from collections import Counter
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from registry_lake import ESTABLISHMENTS, REGISTRY, Dataset
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.tables import Table
from registry_lake.streaming import archives, keyed, layers, monitors
from tests import by_hand, samples
from tests.compare import assert_same_rows, query_expected, to_sorted_tuples


@pytest.fixture
def trickle(spark, lake, tmp_path, monkeypatch):
    """Return a function that runs a streaming job on three micro-batches of randomly ordered rows.

    A crash is injected in the second batch, just after its first write.
    """

    def run_batches(table, start_query):
        rows = samples.make_edge_case_tables()[table]
        random.Random(11).shuffle(rows)
        stream = Dataset(spark, str(tmp_path)).stream(table, maxFilesPerTrigger=1)
        original_publish = Table.publish
        publish_counter = count()

        def write_batch(batch_id):
            path = tmp_path / f"{table}.parquet" / f"{batch_id}.parquet"
            samples.write_rows(path, table, rows[batch_id::3])

        def publish_and_crash(self, version):
            if not self.path.startswith(lake.root):
                return original_publish(self, version)
            if next(publish_counter) == 0:
                original_publish(self, version)
            raise ConnectionError("crash made up for the test")

        write_batch(0)
        start_query(lake, stream).awaitTermination()
        write_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up"
        ):
            patch.setattr(Table, "publish", publish_and_crash)
            start_query(lake, stream).awaitTermination()
        write_batch(2)
        start_query(lake, stream).awaitTermination()
        return rows

    return run_batches


def test_silver_deduplicates_rows_across_batches(lake, folder, trickle):
    trickle("establishments", layers.append_distinct)
    expected = query_expected("stream_silver_dedupe", folder("awkward"))
    assert_same_rows(layers.live_silver(lake).read(), expected)


def test_gold_upserts_latest_row_and_quarantines_null_keys_once(lake, folder, trickle):
    rows = trickle("establishments", layers.upsert_latest)
    assert_same_rows(
        layers.live_gold(lake).read(),
        query_expected("stream_gold_upsert", folder("awkward")),
    )
    n_null_keys = sum(
        any(row[column] is None for column in ESTABLISHMENTS.key[:3]) for row in rows
    )
    assert (
        lake.table("quarantine", "live_establishments_keys").read().count()
        == n_null_keys
    )


def test_hourly_windows_do_not_double_count_rows(lake, folder, trickle):
    trickle("establishments", monitors.count_arrivals)
    expected = query_expected("stream_arrival_windows", folder("awkward"))
    assert_same_rows(lake.table("live", "arrivals").read(), expected)


def test_late_arriving_rows_update_and_retract_alerts(lake, folder, trickle):
    trickle("establishments", monitors.raise_alerts)
    assert_same_rows(
        monitors.read_alerts(lake),
        query_expected("stream_status_alerts", folder("awkward")),
    )


@pytest.mark.parametrize("name", ["gold_establishments", "office_places", "alerts"])
def test_single_row_batch_does_not_rewrite_existing_files(spark, lake, tmp_path, name):
    cities = create_literal_df(
        spark, [(7107, "SAO PAULO")], "idmunicipio bigint, txtmunicipio string"
    )
    start_query = {
        "gold_establishments": layers.upsert_latest,
        "office_places": lambda lake, stream: monitors.count_live_offices(
            lake, stream, cities
        ),
        "alerts": monitors.raise_alerts,
    }[name]
    first_batch = [samples.make_establishment(f"{root:08}") for root in range(50)]
    second_batch = [samples.make_establishment("00000007", situacao_cadastral="08")]
    table, files = lake.table("live", name), []
    for day, rows in zip(samples.DAYS, (first_batch, second_batch)):
        path = tmp_path / "establishments.parquet" / f"{day}.parquet"
        samples.write_rows(
            path,
            "establishments",
            [samples.with_delivery_metadata(row, day) for row in rows],
        )
        start_query(lake, Dataset(spark, str(tmp_path)).stream()).awaitTermination()
        files.append(set(table.read().inputFiles()))
    assert files[0] < files[1]
    assert table.current().facts["rows_written"] == 1


def test_compaction_merges_small_folders_and_skips_large_folder(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS", 3)
    table = lake.table("live", "greatest")
    keyed_table = keyed.KeyedTable(
        table, lambda df: df.groupBy("id").agg(F.max("n").alias("n"))
    )
    for batch_id, size in enumerate([100, 3, 2, 1, 1, 1]):
        keyed_table.add(
            spark.range(size).withColumn("n", F.lit(batch_id)), f"batch {batch_id}"
        )
    folders = table.current().folders
    assert len(folders) <= 3 and folders[:1] == table.version(1).folders
    assert dict(keyed_table.read().collect()) == dict.fromkeys(range(100), 0) | {
        0: 5,
        1: 2,
        2: 1,
    }


def test_shards_wait_for_preceding_shards_and_load_exactly_once(lake, trickle):
    rows = trickle("landing_files", archives.ingest_archives)
    files = {row["file_path"]: row["content"] for row in rows}
    assert_same_rows(archives.summarize_ingest(lake), by_hand.ingest_summary(files))
    for spec in REGISTRY:
        expected = Counter(
            (month, *row.values())
            for month in ("2026-03", "2026-04", "2026-05")
            for path in by_hand.select_shards(files, month, spec)
            if by_hand.status(files[path], spec) == "ok"
            for row in by_hand.parse(files[path], spec)
        )
        assert (
            Counter(to_sorted_tuples(archives.live_bronze(lake, spec).read()))
            == expected
        )
