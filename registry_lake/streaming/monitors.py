"""Streaming metrics and alerts for incoming establishment rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_lake.columns import HASH, SNAPSHOT
from registry_lake.dataset import Dataset, clean_snapshots
from registry_lake.functions.establishment import is_active, municipality_number
from registry_lake.lake import Lake
from registry_lake.operators.changes import deduplicate, is_key_complete
from registry_lake.operators.history import get_latest_rows, resolve_latest
from registry_lake.registry import (
    CNPJ,
    CNPJ_PARTS,
    ESTABLISHMENTS,
    HEAD_OFFICE_FLAG,
    MUNICIPALITIES,
    MUNICIPALITY,
    STATUS,
    STATUS_NAMES,
    UNKNOWN_STATUS,
)
from registry_lake.sources.scratch import materialized
from registry_lake.streaming.keyed import KeyedTable
from registry_lake.streaming.runner import start


def count_arrivals(
    lake: Lake, arrivals: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain total and invalid row counts per UTC hour and snapshot in ``live/arrivals``.

    The state is three counters per hour and snapshot, regardless of the number of rows.
    """
    is_known_status = F.col(STATUS).isin(*STATUS_NAMES)
    counts_df = arrivals.groupBy(
        F.window("received_at", "1 hour")["start"].alias("window_start"), SNAPSHOT
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_key_complete(CNPJ_PARTS)).alias("n_null_key"),
        F.count_if(~is_known_status.eqNullSafe(True)).alias("n_unknown_status"),
    )

    def process_batch(all_counts_df: DataFrame, run_id: str) -> None:
        lake.table("live", "arrivals").overwrite(all_counts_df, run_id=run_id)

    return start(
        lake, "arrivals", counts_df, process_batch, interval, output_mode="complete"
    )


def count_live_offices(
    lake: Lake,
    arrivals: DataFrame,
    municipalities_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Count active head offices and branches per known municipality in ``live/office_counts``.

    A narrow state table tracks the municipality each key is counted in. For each key in a batch,
    the old location is decremented and the new one incremented, so a closure or relocation
    retracts the earlier count. Totals are committed before locations; both writes are idempotent.
    """
    key = list(ESTABLISHMENTS.key)
    group_cols = [MUNICIPALITY, HEAD_OFFICE_FLAG]
    locations = KeyedTable(
        lake.table("live", "office_places"), partial(resolve_latest, key=key)
    )
    totals = lake.table("live", "office_tallies")
    output = lake.table("live", "office_counts")
    active_municipality = F.when(is_active(), municipality_number()).alias(MUNICIPALITY)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*group_cols, F.lit(sign).alias("quantidade"))

    def compute_totals(incoming_df: DataFrame) -> DataFrame:
        counts_df = to_deltas(incoming_df, 1)
        locations_df = locations.table.read_if_exists()
        if locations_df is not None:
            old_df = locations.resolve(locations_df.join(incoming_df, key, "semi"))
            new_df = locations.resolve(old_df.unionByName(incoming_df))
            counts_df = (
                totals.read().union(to_deltas(new_df, 1)).union(to_deltas(old_df, -1))
            )
        return counts_df.groupBy(*group_cols).agg(
            F.sum("quantidade").alias("quantidade")
        )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        with materialized(get_latest_rows(batch_df, key)) as incoming_df:
            if not totals.is_from(run_id):
                totals.overwrite(
                    compute_totals(incoming_df).filter("quantidade > 0"), run_id=run_id
                )
            locations.add(incoming_df, run_id)
        enriched_df = totals.read().join(municipalities_df, MUNICIPALITY)
        output.overwrite(
            enriched_df.select(*group_cols, "txtmunicipio", "quantidade"), run_id=run_id
        )

    offices_df = clean_snapshots(arrivals).select(
        *key, SNAPSHOT, HASH, active_municipality
    )
    return start(lake, "office_counts", offices_df, process_batch, interval)


def raise_alerts(
    lake: Lake, arrivals: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record each tax id's transitions between active and inactive in ``live/alerts``.

    The state for each id is two sets: the snapshots it appeared in and those it was active in.
    Each batch recomputes and emits all alerts for the ids it updates. Both sets only grow, so
    their combined size serves as a revision number. The highest revision is the current one,
    which lets a late-arriving row retract an alert.
    """
    snapshots = F.col("seen")
    active_snapshots = F.col("active")
    transitions = F.zip_with(
        F.slice(snapshots, 2, F.size(snapshots)),
        F.slice(snapshots, 1, F.size(snapshots) - 1),
        lambda curr, prev: F.struct(
            curr.alias(SNAPSHOT),
            prev.alias("previous_snapshot"),
            F.when(
                F.array_contains(active_snapshots, curr)
                == F.array_contains(active_snapshots, prev),
                None,
            )
            .when(F.array_contains(active_snapshots, curr), "reactivated")
            .otherwise("deactivated")
            .alias("alert"),
        ),
    )
    updates_df = (
        clean_snapshots(arrivals)
        .filter(F.col(CNPJ).isNotNull() & (F.col(STATUS) != UNKNOWN_STATUS))
        .groupBy(CNPJ)
        .agg(
            F.sort_array(F.collect_set(SNAPSHOT)).alias("seen"),
            F.collect_set(F.when(is_active(), F.col(SNAPSHOT))).alias("active"),
        )
        .select(
            CNPJ,
            (F.size(snapshots) + F.size(active_snapshots)).alias("revision"),
            F.filter(
                transitions, lambda transition: transition["alert"].isNotNull()
            ).alias("alerts"),
        )
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        alerts = _alerts_table(lake)
        if alerts.table.is_from(run_id):
            # Spark commits state only when the batch is consumed, so a retry must consume it too.
            batch_df.write.format("noop").mode("append").save()
        alerts.add(batch_df, run_id)

    return start(
        lake, "alerts", updates_df, process_batch, interval, output_mode="update"
    )


def read_alerts(lake: Lake) -> DataFrame:
    """Return the current alerts, one per row."""
    return _alerts_table(lake).read().select(CNPJ, F.inline("alerts"))


def _alerts_table(lake: Lake) -> KeyedTable:
    get_latest_revision = partial(
        deduplicate, key=[CNPJ], order_by=[F.desc("revision")]
    )
    return KeyedTable(lake.table("live", "alerts"), get_latest_revision)


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute ingestion metrics over hourly tumbling windows."""
    lake = Lake.open(spark, lake_dir)
    count_arrivals(lake, Dataset(spark, data_dir).stream()).awaitTermination()
    return lake.table("live", "arrivals").read()


def stream_office_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of active head offices and branches per municipality."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    count_live_offices(
        lake, dataset.stream(), dataset.gold(MUNICIPALITIES)
    ).awaitTermination()
    return lake.table("live", "office_counts").read()


def stream_status_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Raise an alert whenever an establishment is deactivated or reactivated."""
    lake = Lake.open(spark, lake_dir)
    raise_alerts(lake, Dataset(spark, data_dir).stream()).awaitTermination()
    return read_alerts(lake)
