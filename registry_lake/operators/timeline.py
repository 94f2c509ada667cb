"""Operators on a table that holds multiple snapshots, identified by snapshot date.

The operators work on deduplicated rows, so a window over a key holds at most one row per
snapshot, regardless of duplicates in the source.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from registry_lake.columns import (
    AUDIT_COLUMNS,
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
from registry_lake.operators.changes import deduplicate, is_key_complete

PACKED = "packed"

# A shuffle partition is skewed if its row count exceeds both SKEW_FACTOR * the mean and FEW_ROWS.
SKEW_FACTOR = 1.2
FEW_ROWS = 1000


def pack_columns(df: DataFrame, *top_level_cols: str) -> DataFrame:
    """Nest all columns except ``top_level_cols`` in the struct ``packed``.

    Sorts and windows copy a struct as one block instead of field by field, which cuts runtime by
    25% on a wide table. Spark still prunes unused fields.
    """
    fields = ", ".join(f"`{name}`" for name in df.columns if name not in top_level_cols)
    return df.selectExpr(
        *(f"`{name}`" for name in top_level_cols), f"struct({fields}) AS {PACKED}"
    )


def deduplicate_snapshots(
    silver: DataFrame, key: Sequence[str], apart: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest hash per snapshot and key, dropping keys that contain a null.

    The ``apart`` columns are added to the deduplication key.
    """
    return deduplicate(silver.filter(is_key_complete(key)), [*key, SNAPSHOT, *apart])


def prune_hot_keys(silver: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pre-deduplicate skewed partitions so that a shuffle by key does not overload a task.

    One shuffle by key serves both deduplication and the history windows, but Spark does not reduce
    hot keys on the map side. This eagerly counts the rows per partition, reading only the key
    columns, and deduplicates just the skewed partitions. The final deduplicated result is the same.
    """
    n_partitions = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(*key), F.lit(n_partitions))
    row_counts = dict(silver.groupBy(partition_id).count().collect())
    skew_threshold = max(
        SKEW_FACTOR * sum(row_counts.values()) / n_partitions, FEW_ROWS
    )
    skewed_partitions = [
        index for index, count in row_counts.items() if count > skew_threshold
    ]
    if not skewed_partitions:
        return silver
    is_skewed = F.array_contains(F.lit(skewed_partitions), partition_id)
    return silver.filter(~is_skewed).union(
        deduplicate(silver.filter(is_skewed), [*key, SNAPSHOT])
    )


def key_history_window(key: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and ordered by snapshot date, oldest first."""
    return Window.partitionBy(*key).orderBy(SNAPSHOT)


def full_key_history_window(key: Sequence[str]) -> WindowSpec:
    """Return :func:`key_history_window` with an unbounded frame that includes later snapshots."""
    return key_history_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def next_snapshot(snapshots: Sequence[date]) -> Column:
    """Return the date after the row's snapshot date in ``snapshots``, or null for the last one."""
    next_dates = F.create_map(
        *(F.lit(day) for pair in pairwise(snapshots) for day in pair)
    )
    return F.try_element_at(next_dates.cast("map<date, date>"), F.col(SNAPSHOT))


def change_label(key: Sequence[str]) -> Column:
    """Return the change label a deduplicated row gets when the snapshots are upserted in order.

    After every run the stored hash is that of the key's latest row, so the label depends only on
    the key's previous row and the target table does not need to be read.
    """
    previous_hash = F.lag(HASH).over(key_history_window(key))
    return (
        F.when(previous_hash.isNull() | ~is_key_complete(key), NEW)
        .when(previous_hash != F.col(HASH), UPDATED)
        .otherwise(UNCHANGED)
    )


def replay_upserts(
    silver: DataFrame, key: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Return every row version that upserting the snapshots in date order would store.

    Besides the table's columns, each row has the date of the snapshot that wrote it and
    ``replaced_on``, the date of the next one to change it (null if there is none). ``extra_cols``
    are evaluated on the deduplicated source rows, whose values are in the struct ``packed``, and
    may use :func:`full_key_history_window`.

    This takes two shuffles for any number of snapshots, and unused columns are pruned from both.
    Most rows are unchanged and are filtered out before nulls are forward-filled.
    """
    last_seen = F.max(IMPORTED_AT).over(full_key_history_window(key))
    tracking_cols = {
        LABEL: change_label(key),
        LAST_SEEN: F.when(is_key_complete(key), last_seen).otherwise(
            F.col(IMPORTED_AT)
        ),
    }
    changed_df = (
        deduplicate(
            pack_columns(silver, *key, *AUDIT_COLUMNS, SNAPSHOT), [*key, SNAPSHOT]
        )
        .withColumns({**tracking_cols, **extra_cols})
        .filter(F.col(LABEL) != UNCHANGED)
        .select("*", f"{PACKED}.*", is_key_complete(key).alias("_complete"))
    )
    window_sql = (
        f"PARTITION BY {', '.join(f'`{col}`' for col in key)} ORDER BY {SNAPSHOT}"
    )

    def build_column_sql(name: str) -> str:
        if name in (*key, HASH, IMPORTED_AT, SNAPSHOT):
            return f"`{name}`"
        if name == UPDATED_AT:
            return f"IF({LABEL} = '{UPDATED}', {IMPORTED_AT}, NULL)"
        forward_filled = (
            f"last(`{name}`, true) OVER ({window_sql} ROWS UNBOUNDED PRECEDING)"
        )
        return f"IF(_complete, {forward_filled}, `{name}`)"

    return changed_df.selectExpr(
        *(f"{build_column_sql(name)} AS `{name}`" for name in silver.columns),
        LAST_SEEN,
        f"IF(_complete, lead({SNAPSHOT}) OVER ({window_sql}), NULL) AS replaced_on",
        *extra_cols,
    )


def rebuild_current_state(
    silver: DataFrame, key: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Compute, in one pass, the table that results from upserting every snapshot in date order."""
    return (
        replay_upserts(silver, key, **extra_cols)
        .filter("replaced_on IS NULL")
        .drop("replaced_on", SNAPSHOT)
    )


def pair_with_previous(
    df: DataFrame, key: Sequence[str], column: str, snapshots: Sequence[date]
) -> DataFrame:
    """Pair a non-null column with its value in the immediately preceding snapshot.

    ``df`` must have one row per key and snapshot. For each snapshot, the result has one row per key
    in that snapshot or the previous one. ``old`` or ``new`` is null where the key is missing.
    """
    previous_date = next_snapshot(snapshots[::-1])
    next_date = next_snapshot(snapshots)
    window = key_history_window(key)
    current_pair = F.struct(
        F.col(SNAPSHOT),
        F.when(
            F.lag(SNAPSHOT).over(window) == previous_date, F.lag(column).over(window)
        ).alias("old"),
        F.col(column).alias("new"),
    )
    deletion_pair = F.struct(
        F.when(~F.lead(SNAPSHOT).over(window).eqNullSafe(next_date), next_date).alias(
            SNAPSHOT
        ),
        F.col(column).alias("old"),
        F.lit(None).alias("new"),
    )
    return (
        df.select(*key, F.array(current_pair, deletion_pair).alias("pairs"))
        .select(*key, F.inline("pairs"))
        .filter(F.col(SNAPSHOT).isNotNull())
    )


def build_change_feed(
    silver: DataFrame, key: Sequence[str], snapshots: Sequence[date]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        pair_with_previous(deduplicate_snapshots(silver, key), key, HASH, snapshots)
        .filter(~old.eqNullSafe(new))
        .select(
            SNAPSHOT,
            *key,
            change_type.alias("change_type"),
            old.alias("old_hash"),
            new.alias("new_hash"),
        )
    )


def compare_fields(
    silver: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return a field-level diff for each deduplicated row that differs from its key's previous row.

    ``changes`` lists the differences as ``(column_name, old_value, new_value)`` strings, in column
    order. Values are compared instead of hashes, so a value that moved between columns is detected.
    """
    diff_sql = ", ".join(
        f"IF(old.`{name}` <=> new.`{name}`, NULL, named_struct('column_name', '{name}', "
        f"'old_value', string(old.`{name}`), 'new_value', string(new.`{name}`)))"
        for name in columns
    )
    window = key_history_window(key)
    id_cols = [*key, SNAPSHOT, HASH]
    return (
        deduplicate_snapshots(
            pack_columns(silver.select(*id_cols, *columns), *id_cols), key
        )
        .withColumnRenamed(PACKED, "new")
        .withColumns(
            {
                "old": F.lag("new").over(window),
                "previous_snapshot": F.lag(SNAPSHOT).over(window),
            }
        )
        .filter(F.col("old") != F.col("new"))
        .select(
            *key,
            SNAPSHOT,
            "previous_snapshot",
            F.expr(f"array_compact(array({diff_sql}))").alias("changes"),
        )
    )
