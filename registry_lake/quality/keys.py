"""Upsert audits: changes missed and stale data left by deduplication, hashing and merging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.columns import AUDIT_COLUMNS, HASH, SNAPSHOT, UNCHANGED
from registry_lake.dataset import Dataset
from registry_lake.functions.cleaning import row_layout
from registry_lake.functions.establishment import has_tax_id, is_head_office
from registry_lake.operators.changes import is_key_complete
from registry_lake.operators.timeline import (
    PACKED,
    full_key_history_window,
    key_history_window,
    change_label,
    compare_fields,
    rebuild_current_state,
)
from registry_lake.registry import (
    CNPJ_PARTS,
    COMPANY,
    ESTABLISHMENTS,
    MUNICIPALITY,
    STATUS,
)
from registry_lake.sources.scratch import materialize
from registry_lake.spec import TableSpec


def find_duplicates(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys that appear more than once in a snapshot.

    ``hides_update`` is true when a changed row was delivered but the row kept by deduplication
    matches the existing gold row, so gold is not updated.
    """
    hides_update = (F.col("n_versions") > 1) & (change_label(spec.key) == UNCHANGED)
    return (
        silver.groupBy(SNAPSHOT, *spec.key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(HASH).alias("n_versions"),
            F.max(HASH).alias(HASH),
        )
        .withColumn("hides_update", hides_update)
        .filter("n_rows > 1")
        .withColumnRenamed(HASH, "survivor_hash")
    )


def find_hash_collisions(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Find keys with distinct rows that share a row hash, and list the columns that differ.

    Rows with the same hash can differ only in their field boundaries. These rare groups are
    identified from a narrow projection, and only they are compared column by column.
    """
    group_columns = [*spec.key, HASH]
    layout = row_layout(spec.attributes)
    valid_rows = silver.filter(is_key_complete(spec.key))
    candidate_hashes = materialize(
        valid_rows.select(HASH, layout.alias("layout"))
        .groupBy(HASH)
        .agg((F.min("layout") != F.max("layout")).alias("differs"))
        .filter("differs")
    )
    differing_columns_sql = ", ".join(
        f"IF(min(struct(`{name}`)) <> max(struct(`{name}`)), '{name}', NULL)"
        for name in spec.attributes
    )
    return (
        valid_rows.join(candidate_hashes, HASH, "semi")
        .groupBy(*group_columns, *spec.attributes)
        .agg(F.min(SNAPSHOT).alias("first"), F.max(SNAPSHOT).alias("last"))
        .withColumn("n_variants", F.count("*").over(Window.partitionBy(*group_columns)))
        .filter("n_variants > 1")
        .groupBy(*group_columns, "n_variants")
        .agg(
            F.expr(f"concat_ws(',', {differing_columns_sql})").alias(
                "differing_columns"
            ),
            F.min("first").alias("first_snapshot"),
            F.max("last").alias("last_snapshot"),
        )
    )


def find_stale_values(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Find values retained in gold that are null in the key's latest source record."""
    history_window = full_key_history_window(spec.key)
    # Check for nulls only after the window. With a per-column check inside it, the optimiser
    # runs out of memory during constraint propagation.
    gold = rebuild_current_state(
        silver.filter(is_key_complete(spec.key)).select(
            *spec.columns, *AUDIT_COLUMNS, SNAPSHOT
        ),
        spec.key,
        last_snapshot=F.max(SNAPSHOT).over(history_window),
        latest=F.last(PACKED).over(history_window),
    )
    stale_values_sql = ", ".join(
        f"'{name}', IF(latest.`{name}` IS NULL, string(`{name}`), NULL)"
        for name in spec.attributes
    )
    return gold.selectExpr(
        *spec.key,
        f"explode(map({stale_values_sql})) AS (column_name, gold_value)",
        "last_snapshot",
    ).filter("gold_value IS NOT NULL")


def find_reverted_changes(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Find changes reverted by the next change to the same field, which suggests a bad delivery."""
    field_history_window = key_history_window([*spec.key, "column_name"])
    return (
        compare_fields(silver, spec.key, spec.attributes)
        .select(*spec.key, SNAPSHOT, F.inline("changes"))
        .withColumn(
            "next", F.lead(F.struct(SNAPSHOT, "new_value")).over(field_history_window)
        )
        .filter("next IS NOT NULL AND next.new_value <=> old_value")
        .select(
            *spec.key,
            "column_name",
            F.col(SNAPSHOT).alias("changed_on"),
            F.col("next")[SNAPSHOT].alias("reverted_on"),
            F.col("old_value").alias("restored_value"),
            F.col("new_value").alias("interim_value"),
        )
    )


def find_missing_establishments(
    silver: DataFrame, latest_snapshot: date | None
) -> DataFrame:
    """Find gold establishments that are missing from ``latest_snapshot``.

    ``flag_changed`` marks those that are missing only because their head-office flag changed.
    """
    key = ESTABLISHMENTS.key
    history_window = full_key_history_window(key)
    history_stats = {
        "first_seen": F.min(SNAPSHOT).over(history_window),
        "last_seen": F.max(SNAPSHOT).over(history_window),
        "n_snapshots": F.count("*").over(history_window),
    }
    is_present = F.col("last_seen") == latest_snapshot
    return (
        rebuild_current_state(silver.filter(is_key_complete(key)), key, **history_stats)
        .withColumn(
            "flag_changed", F.bool_or(is_present).over(Window.partitionBy(*CNPJ_PARTS))
        )
        .filter(~is_present)
        .select(*key, STATUS, MUNICIPALITY, *history_stats, "flag_changed")
    )


def find_head_office_conflicts(gold: DataFrame) -> DataFrame:
    """Find companies without exactly one head office, or with an establishment under both flags."""
    return (
        gold.filter(has_tax_id())
        .groupBy(*CNPJ_PARTS)
        .agg(
            F.bool_or(is_head_office()).alias("head"),
            F.bool_or(~is_head_office()).alias("branch"),
        )
        .groupBy(COMPANY)
        .agg(
            F.count("*").alias("n_establishments"),
            F.count_if("head").alias("n_head_offices"),
            F.count_if(F.col("head") & F.col("branch")).alias("n_double_counted"),
        )
        .filter("n_head_offices <> 1 OR n_double_counted > 0")
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, the version retained, and any updates masked by deduplication."""
    return find_duplicates(Dataset(spark, data_dir).silver(), ESTABLISHMENTS)


def fingerprint_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that go undetected because of row hash collisions."""
    return find_hash_collisions(Dataset(spark, data_dir).silver(), ESTABLISHMENTS)


def stale_gold_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold values that the source has set to null but the upsert cannot clear."""
    return find_stale_values(Dataset(spark, data_dir).silver(), ESTABLISHMENTS)


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields that changed and then reverted to their previous value."""
    return find_reverted_changes(Dataset(spark, data_dir).silver(), ESTABLISHMENTS)


def vanished_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gold rows that the registry no longer publishes."""
    dataset = Dataset(spark, data_dir)
    return find_missing_establishments(dataset.silver(), dataset.latest_snapshot())


def head_office_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose inconsistent head-office flags distort the head-office report."""
    return find_head_office_conflicts(Dataset(spark, data_dir).gold())
