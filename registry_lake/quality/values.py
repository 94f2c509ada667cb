"""Column-level audits, before and after cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.cleaning import compact_date
from registry_lake.operators.standardize import DATE_PREFIX
from registry_lake.registry import (
    DIGIT_COLUMNS,
    ESTABLISHMENTS,
    HEAD_OFFICE_FLAG,
    STATUS,
    STATUS_NAMES,
)


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts and max length per snapshot and text column."""
    value, frequency = F.col("value"), F.col("count")
    return (
        raw.unpivot(SNAPSHOT, list(columns), "column_name", "value")
        .groupBy(SNAPSHOT, "column_name", "value")
        .count()
        .groupBy(SNAPSHOT, "column_name")
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def count_cleaning_losses(raw: DataFrame) -> DataFrame:
    """Count raw values that cleaning converts to null, '' or a default, per snapshot and column."""
    date_columns = [
        name for name in ESTABLISHMENTS.columns if name.startswith(DATE_PREFIX)
    ]
    loss_conditions = {
        **{name: compact_date(F.col(name)).isNull() for name in date_columns},
        **{name: ~F.col(name).rlike("[0-9]") for name in DIGIT_COLUMNS},
        STATUS: ~F.col(STATUS).isin(*STATUS_NAMES),
        HEAD_OFFICE_FLAG: ~F.col(HEAD_OFFICE_FLAG).isin("1", "2"),
    }
    # Collapse valid values into one group so that only the lost values are shuffled.
    outcomes = [
        F.struct(
            F.col(name).isNotNull().alias("filled"),
            F.when(is_lost, F.col(name)).alias("lost_value"),
        ).alias(name)
        for name, is_lost in loss_conditions.items()
    ]
    frequency = F.col("count")
    lost_value = F.col("lost_value")
    frequency_sort_key = F.when(
        lost_value.isNotNull(), F.struct(-frequency, lost_value)
    )
    return (
        raw.select(SNAPSHOT, *outcomes)
        .unpivot(SNAPSHOT, list(loss_conditions), "column_name", "outcome")
        .select(SNAPSHOT, "column_name", "outcome.*")
        .groupBy(SNAPSHOT, "column_name", "filled", "lost_value")
        .count()
        .groupBy(SNAPSHOT, "column_name")
        .agg(
            F.sum(F.when(F.col("filled"), frequency).otherwise(0)).alias("n_filled"),
            F.sum(F.when(lost_value.isNotNull(), frequency).otherwise(0)).alias(
                "n_lost"
            ),
            F.min_by(lost_value, frequency_sort_key).alias("top_lost_value"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column of every snapshot to detect empty, shifted or drifting columns."""
    raw = Dataset(spark, data_dir).read(ESTABLISHMENTS.name)
    return profile_columns(raw, ESTABLISHMENTS.columns)


def cleaning_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values silently lost during standardisation and report the most frequent one."""
    return count_cleaning_losses(Dataset(spark, data_dir).read(ESTABLISHMENTS.name))
