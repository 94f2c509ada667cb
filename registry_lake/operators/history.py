"""Merge strategies that track what the upsert does not: row history, nulled fields and deletes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.columns import HASH, IMPORTED_AT, SNAPSHOT, UPDATED_AT
from registry_lake.operators.changes import (
    deduplicate,
    is_key_complete,
    require_same_columns,
)
from registry_lake.operators.timeline import (
    PACKED,
    pack_columns,
    deduplicate_snapshots,
    prune_hot_keys,
)


def extend_history(
    history: DataFrame | None, silver: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge later snapshots into an SCD Type 2 table, or initialise one if ``history`` is None.

    A version starts when a complete key first appears and whenever its hash changes; missing keys
    are left unchanged. It is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    Closed versions are copied without a shuffle. Current versions and incoming rows share one
    shuffle and one sort.
    """
    rows = silver.drop(IMPORTED_AT, UPDATED_AT).withColumn(
        "version", F.lit(None).cast("int")
    )
    # _delivered is null for stored versions, so they sort first and are kept on a snapshot reload.
    incoming = rows.withColumn("_delivered", F.col(SNAPSHOT))
    candidates = prune_hot_keys(incoming.filter(is_key_complete(key)), key)
    if history is not None:
        current = history.filter("is_current").drop("valid_to", "is_current")
        current = current.withColumnRenamed("valid_from", SNAPSHOT)
        require_same_columns(current, rows)
        candidates = candidates.unionByName(current, allowMissingColumns=True)
    packed = pack_columns(
        candidates.repartition(*key), *key, HASH, SNAPSHOT, "version", "_delivered"
    )
    window = Window.partitionBy(*key).orderBy(SNAPSHOT, "_delivered")
    first_version = F.coalesce(F.first("version").over(window), F.lit(1))
    versions = (
        deduplicate_snapshots(packed, key, apart=["_delivered"])
        .withColumn("_repeat", F.lag(HASH).over(window).eqNullSafe(F.col(HASH)))
        .filter("NOT _repeat")
        .withColumns(
            {
                "version": first_version + F.row_number().over(window) - 1,
                "valid_to": F.lead(SNAPSHOT).over(window),
            }
        )
        .select("*", f"{PACKED}.*")
        .selectExpr(
            *(f"`{name}`" for name in rows.columns if name != SNAPSHOT),
            f"{SNAPSHOT} AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
    return (
        versions
        if history is None
        else versions.unionByName(history.filter("NOT is_current"))
    )


def merge_mirror(
    target: DataFrame | None,
    snapshot: DataFrame,
    key: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Merge a snapshot into a table that mirrors the source, using soft deletes.

    Deduplicated rows with complete keys replace whole target rows. A target key missing from the
    snapshot gets ``deleted_on``, which is cleared if the key reappears. The merge is idempotent.
    """
    incoming = deduplicate(snapshot.filter(is_key_complete(key)), key).drop(
        IMPORTED_AT, UPDATED_AT
    )
    if target is None:
        return incoming.withColumns(
            {"first_seen": F.lit(snapshot_date), "deleted_on": F.lit(None).cast("date")}
        )
    require_same_columns(target.drop("first_seen", "deleted_on"), incoming)
    is_missing = f"incoming.{HASH} IS NULL"
    return (
        target.alias("stored")
        .join(incoming.alias("incoming"), list(key), "full")
        .selectExpr(
            *(
                (
                    f"`{name}`"
                    if name in key
                    else f"IF({is_missing}, stored.`{name}`, incoming.`{name}`) AS `{name}`"
                )
                for name in incoming.columns
            ),
            f"coalesce(first_seen, DATE '{snapshot_date}') AS first_seen",
            f"IF({is_missing}, coalesce(deleted_on, DATE '{snapshot_date}'), NULL) AS deleted_on",
        )
    )


def get_latest_rows(silver: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each complete key, breaking ties by greatest hash.

    ``first_seen`` is the key's earliest snapshot. Both use plain aggregates, so the result is
    unaffected by row order or duplicates, and hot keys are combined map-side.
    """
    rows = silver.filter(is_key_complete(key)).drop(IMPORTED_AT, UPDATED_AT)
    return resolve_latest(rows.withColumn("first_seen", F.col(SNAPSHOT)), key)


def resolve_latest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Reduce a union of :func:`get_latest_rows` results to the latest row per key."""
    value_cols = [
        name
        for name in rows.columns
        if name not in (*key, SNAPSHOT, HASH, "first_seen")
    ]
    return (
        rows.select(
            *key, "first_seen", F.struct(SNAPSHOT, HASH, *value_cols).alias("row")
        )
        .groupBy(*key)
        .agg(F.max("row").alias("row"), F.min("first_seen").alias("first_seen"))
        .select(*key, "row.*", "first_seen")
        .select(*rows.columns)
    )
