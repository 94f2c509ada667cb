"""Delivery audits: file structure, timeliness and completeness."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.cleaning import row_hash, row_layout
from registry_lake.functions.dates import scheduled_time
from registry_lake.functions.lines import field_count, is_blank
from registry_lake.operators.timeline import next_snapshot
from registry_lake.registry import CNPJ, ESTABLISHMENTS
from registry_lake.spec import TableSpec


def audit_files(raw_lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Count blank, malformed, short, valid and long lines per file.

    Expects ``(file_path, line_no, line_bytes)`` rows. A lenient load skips blank lines, pads short
    ones, truncates long ones and may misparse malformed ones. ``looks_utf8`` flags files whose
    accented characters were probably encoded as UTF-8 instead of ISO-8859-1.
    """
    expected_fields = len(spec.columns)
    line, n_fields = F.col("line"), F.col("width")
    return (
        raw_lines.withColumn("line", F.decode("line_bytes", "ISO-8859-1"))
        .select(
            "file_path",
            "line_no",
            is_blank(line).alias("blank"),
            field_count(line, spec.separator, expected_fields).alias("width"),
            (F.octet_length(line) > F.octet_length("line_bytes")).alias(
                "has_high_byte"
            ),
            F.is_valid_utf8(F.col("line_bytes").cast("string")).alias("valid_utf8"),
        )
        .groupBy("file_path")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("blank").alias("n_blank"),
            F.count_if(~F.col("blank") & n_fields.isNull()).alias("n_irregular"),
            F.count_if(n_fields < expected_fields).alias("n_short"),
            F.count_if(n_fields == expected_fields).alias("n_good"),
            F.count_if(n_fields > expected_fields).alias("n_long"),
            F.min_by(n_fields, F.when(n_fields.isNotNull(), F.col("line_no"))).alias(
                "width"
            ),
            (F.bool_or("has_high_byte") & F.bool_and("valid_utf8")).alias("looks_utf8"),
        )
    )


def audit_arrivals(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count duplicate, late and out-of-order rows per snapshot and source file.

    A row is out of order if it arrived after data from a newer snapshot. Duplicates are detected
    using a 40-byte digest to avoid shuffling the raw values.
    """
    received_at = F.col("received_at")
    later_snapshots = Window.orderBy(SNAPSHOT).rowsBetween(1, Window.unboundedFollowing)
    # Small enough to broadcast: one row per snapshot date.
    arrival_cutoffs = F.broadcast(
        raw.groupBy(SNAPSHOT)
        .agg(F.min(received_at).alias("first"))
        .select(SNAPSHOT, F.min("first").over(later_snapshots).alias("overtaken_at"))
    )
    return (
        raw.join(arrival_cutoffs, SNAPSHOT)
        .groupBy(
            SNAPSHOT,
            "source_file",
            F.unhex(row_hash(spec.columns)),
            row_layout(spec.columns),
        )
        .agg(
            F.count("*").alias("copies"),
            F.count_if(received_at > scheduled_time(F.col(SNAPSHOT))).alias("late"),
            F.count_if(received_at > F.col("overtaken_at")).alias("overtaken"),
            F.min(received_at).alias("first"),
            F.max(received_at).alias("last"),
        )
        .groupBy(SNAPSHOT, "source_file")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
            F.sum("late").alias("n_late"),
            F.sum("overtaken").alias("n_overtaken"),
            F.min("first").alias("first_received"),
            F.max("last").alias("last_received"),
        )
    )


def check_completeness(
    silver: DataFrame, snapshots: Sequence[date], max_missing_percent: int = 2
) -> DataFrame:
    """Count, per snapshot and state, the previous snapshot's tax IDs that are entirely missing."""
    occurrences = F.col("listed")
    n_expected = F.col("n_expected")
    n_missing = F.col("n_missing")
    # Each ID's set is bounded by the report size: at most one entry per snapshot and state.
    return (
        silver.filter(F.col(CNPJ).isNotNull())
        .groupBy(CNPJ)
        .agg(F.collect_set(F.struct(SNAPSHOT, "uf")).alias("listed"))
        .select(occurrences[SNAPSHOT].alias("present_in"), F.inline(occurrences))
        .withColumn(SNAPSHOT, next_snapshot(snapshots))
        .filter(F.col(SNAPSHOT).isNotNull())
        .groupBy(SNAPSHOT, "uf")
        .agg(
            F.count("*").alias("n_expected"),
            F.count_if(~F.array_contains("present_in", F.col(SNAPSHOT))).alias(
                "n_missing"
            ),
        )
        .withColumns(
            {
                "missing_share": n_missing / n_expected,
                "passed": n_missing * 100 <= n_expected * max_missing_percent,
            }
        )
    )


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per file that a lenient load would skip, pad, truncate or misparse."""
    return audit_files(Dataset(spark, data_dir).read("shard_lines"), ESTABLISHMENTS)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that were duplicated, missed the monthly run or arrived out of order."""
    return audit_arrivals(
        Dataset(spark, data_dir).read(ESTABLISHMENTS.name), ESTABLISHMENTS
    )


def snapshot_completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incomplete snapshots from the share of missing tax IDs in each state."""
    dataset = Dataset(spark, data_dir)
    return check_completeness(dataset.silver(), dataset.snapshots())
