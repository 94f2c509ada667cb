"""Change detection and upsert of one standardised snapshot against a current-state table.

A key is *complete* if none of its columns is null. Incomplete keys are deduplicated like any other
but never match a target row, so every run inserts them again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.columns import (
    HASH,
    IMPORTED_AT,
    LABEL,
    LAST_SEEN,
    NEW,
    SUPERSEDED,
    UNCHANGED,
    UPDATED,
    UPDATED_AT,
)


class SchemaMismatch(ValueError):
    """Raised when a snapshot's column names or types differ from those of the target table."""


def is_key_complete(key: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))


def get_null_key_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows with a null key column, rebalanced to avoid writing one file per input task."""
    return rows.filter(~is_key_complete(key)).hint("rebalance")


def deduplicate(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, which defaults to descending hash.

    Spark also applies the limit of one row per key before the shuffle, so even a hot key
    shuffles at most one row from each task.
    """
    window = Window.partitionBy(*key).orderBy(*(order_by or [F.desc(HASH)]))
    ranked = rows.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def classify_changes(
    snapshot: DataFrame, target: DataFrame | None, key: Sequence[str]
) -> DataFrame:
    """Label every snapshot row as new, updated or unchanged, replacing any existing label.

    Only the target's keys and hashes are read. Both join inputs come directly from a shuffle,
    which is the plan shape that adaptive query execution needs to split skewed partitions.
    """
    snapshot = snapshot.drop(LABEL)
    if target is None:
        return snapshot.withColumn(LABEL, F.lit(NEW))
    stored = target.select(
        *key, F.col(HASH).alias("_hash"), F.lit(True).alias("_found")
    )
    label = (
        F.when(F.col("_found").isNull(), NEW)
        .when(F.col("_hash") != F.col(HASH), UPDATED)
        .otherwise(UNCHANGED)
    )
    return snapshot.join(stored, list(key), "left").select(
        *snapshot.columns, label.alias(LABEL)
    )


def split_changes(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labelled rows into inserts and updates, dropping the label column."""
    label = F.col(LABEL)
    return labelled.filter(label == NEW).drop(LABEL), labelled.filter(
        label == UPDATED
    ).drop(LABEL)


def nullify_unchanged(labelled: DataFrame, key: Sequence[str]) -> DataFrame:
    """Null out the values of unchanged rows, which an upsert would shuffle but never use.

    Most rows of a full snapshot are unchanged. Their keys and hashes are preserved because
    deduplication needs them. The labels must have been computed against the upsert's target.
    """
    required_cols = {*key, HASH, IMPORTED_AT, LABEL}
    return labelled.selectExpr(
        *(
            (
                f"`{name}`"
                if name in required_cols
                else f"IF({LABEL} = '{UNCHANGED}', NULL, `{name}`) AS `{name}`"
            )
            for name in labelled.columns
        )
    )


def upsert(
    target: DataFrame | None,
    snapshot: DataFrame,
    key: Sequence[str],
    n_buckets: int | None = None,
) -> DataFrame:
    """Merge a snapshot into a current-state table, or initialise one if ``target`` is None.

    The snapshot is deduplicated and rows with new keys are inserted. A row with a different hash
    updates the target row: its non-null values overwrite the stored ones and both timestamps are
    set to its import time. Nothing is deleted. A row is *superseded*, and ignored, if a later run
    has already loaded its key, which makes it safe to backfill a missed month.

    The result has the snapshot's columns, each key's last-seen timestamp and a change label (null
    if the key is not in the snapshot). The join reuses the deduplication shuffle, so each side is
    shuffled once. For a target bucketed by key, pass ``n_buckets`` to repartition the deduplicated
    rows to match, so that the target is not shuffled at all.
    """
    deduplicated = deduplicate(snapshot.drop(LABEL), key)
    if n_buckets:
        deduplicated = deduplicated.repartition(n_buckets, *key)
    if target is None:
        return classify_changes(
            deduplicated.withColumn(LAST_SEEN, F.col(IMPORTED_AT)), None, key
        )
    return _merge(target, deduplicated, key, "full")


def apply_updates(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge corrections like :func:`upsert`, but without inserting unmatched rows."""
    return _merge(target, deduplicate(updates.drop(LABEL), key), key, "left")


def change_metrics(key: Sequence[str]) -> dict[str, Column]:
    """Return aggregate expressions that count deduplicated rows by change label."""
    label = F.col(LABEL)
    return {
        "n_new": F.count_if(label == NEW),
        "n_updated": F.count_if(label == UPDATED),
        "n_unchanged": F.count_if(label == UNCHANGED),
        "n_superseded": F.count_if(label == SUPERSEDED),
        "n_null_key": F.count_if((label == NEW) & ~is_key_complete(key)),
    }


def require_same_columns(target: DataFrame, incoming: DataFrame) -> None:
    """Raise :class:`SchemaMismatch` unless names and types match, ignoring order and case."""
    expected, actual = (
        {f"{name.lower()} {dtype}" for name, dtype in df.dtypes}
        for df in (target, incoming)
    )
    if expected != actual:
        raise SchemaMismatch(
            f"missing columns: {sorted(expected - actual)}; unexpected: {sorted(actual - expected)}"
        )


def _merge(
    target: DataFrame, source: DataFrame, key: Sequence[str], join_type: str
) -> DataFrame:
    require_same_columns(target.drop(LABEL, LAST_SEEN), source)
    if LAST_SEEN not in target.columns:
        target = target.withColumn(LAST_SEEN, F.col(IMPORTED_AT))
    stored = target.drop(LABEL).withColumn("_present", F.lit(True)).alias("stored")
    incoming = source.withColumn("_present", F.lit(True)).alias("incoming")
    labelled = stored.join(incoming, list(key), join_type).withColumn(
        LABEL,
        F.when(F.col("incoming._present").isNull(), None)
        .when(F.col("stored._present").isNull(), NEW)
        .when(F.col(f"incoming.{IMPORTED_AT}") < F.col(LAST_SEEN), SUPERSEDED)
        .when(F.col(f"incoming.{HASH}") != F.col(f"stored.{HASH}"), UPDATED)
        .otherwise(UNCHANGED),
    )

    def build_merge_expr(name: str) -> str:
        if name in key:
            return f"`{name}`"
        if name == UPDATED_AT:
            return f"IF({LABEL} = '{UPDATED}', incoming.{IMPORTED_AT}, stored.{UPDATED_AT})"
        return f"IF(_taken AND incoming.`{name}` IS NOT NULL, incoming.`{name}`, stored.`{name}`)"

    is_new_or_updated = F.col(LABEL).isin(NEW, UPDATED).eqNullSafe(True)
    return labelled.withColumn("_taken", is_new_or_updated).selectExpr(
        *(f"{build_merge_expr(name)} AS `{name}`" for name in source.columns),
        f"greatest({LAST_SEEN}, incoming.{IMPORTED_AT}) AS {LAST_SEEN}",
        LABEL,
    )
