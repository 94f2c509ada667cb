"""Approximate aggregations that scan once and shuffle mergeable sketches instead of rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.columns import HASH, SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    has_company,
    has_email,
    is_active,
    municipality_number,
)
from registry_lake.lake import Lake
from registry_lake.registry import CNPJ, COMPANY, MUNICIPALITY

# HyperLogLog precision, as log2 of the bucket count. The standard errors are 1.1% and 0.4%.
CITY_SKETCH_BITS = 13
SNAPSHOT_SKETCH_BITS = 16

# The quantile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 2_000

# Enough counters to keep the count error per email address below 1/4000 of the row count.
EMAIL_COUNTERS = 10_000


def estimate_companies(silver: DataFrame) -> DataFrame:
    """Count active rows and estimate active companies per snapshot and municipality number."""
    approx_companies = F.hll_sketch_estimate(
        F.hll_sketch_agg(COMPANY, CITY_SKETCH_BITS)
    )
    return (
        silver.filter(is_active() & has_company())
        .groupBy(SNAPSHOT, municipality_number().alias(MUNICIPALITY))
        .agg(F.count("*").alias("n_rows"), approx_companies.alias("approx_companies"))
    )


def sketch_snapshots(silver: DataFrame) -> DataFrame:
    """Summarize each snapshot as a row count and HLL sketches of IDs and hashes (about 130 kB)."""
    return silver.groupBy(SNAPSHOT).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(CNPJ, SNAPSHOT_SKETCH_BITS).alias("ids"),
        F.hll_sketch_agg(HASH, SNAPSHOT_SKETCH_BITS).alias("versions"),
    )


def estimate_growth(sketches: DataFrame) -> DataFrame:
    """Estimate cumulative distinct IDs and row versions using only the per-snapshot sketches."""

    def estimate_cumulative(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch_col).over(Window.orderBy(SNAPSHOT))
        )

    return sketches.select(
        SNAPSHOT,
        "n_rows",
        F.hll_sketch_estimate("ids").alias("approx_ids"),
        estimate_cumulative("ids").alias("approx_ids_to_date"),
        estimate_cumulative("versions").alias("approx_versions_to_date"),
    )


def estimate_ages(silver: DataFrame) -> DataFrame:
    """Estimate the p10, p50 and p90 age of active establishments per snapshot and state."""
    percentiles = (10, 50, 90)
    age_quantiles = F.percentile_approx(
        "age", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        silver.withColumn("age", F.datediff(SNAPSHOT, "data_inicio_atividade"))
        .filter(is_active() & (F.col("age") >= 0))
        .groupBy(SNAPSHOT, "uf")
        .agg(F.count("*").alias("n_rows"), age_quantiles.alias("ages"))
        .withColumns(
            {f"p{p}_days": F.col("ages")[i] for i, p in enumerate(percentiles)}
        )
        .drop("ages")
    )


def find_frequent_emails(silver: DataFrame, support_divisor: int = 200) -> DataFrame:
    """Find heavy-hitter email addresses in each snapshot using approximate counts.

    Every address on at least ``1 / support_divisor`` of the rows with an email is reported.
    Addresses below half that threshold are never reported.
    """
    n_counters = max(EMAIL_COUNTERS, 50 * support_divisor)
    top_emails = F.expr(f"approx_top_k(email, {2 * support_divisor}, {n_counters})")
    return (
        silver.filter(has_email())
        .groupBy(SNAPSHOT)
        .agg(top_emails.alias("commonest"), F.count("*").alias("snapshot_rows"))
        .select(
            SNAPSHOT,
            F.inline("commonest").alias("email", "approx_rows"),
            "snapshot_rows",
        )
        .filter(F.col("approx_rows") * support_divisor >= 0.75 * F.col("snapshot_rows"))
    )


def approx_companies_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies are active in each municipality in each month."""
    return estimate_companies(Dataset(spark, data_dir).silver())


def approx_registry_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate the growth of the gold and history tables."""
    table = Lake.open(spark, lake_dir).table("audit", "snapshot_sketches")
    stored = table.overwrite(sketch_snapshots(Dataset(spark, data_dir).silver()))
    return estimate_growth(table.read(stored))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age distribution of active establishments in each state and month."""
    return estimate_ages(Dataset(spark, data_dir).silver())


def frequent_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the email addresses on a large share of a month's records, such as those of agents."""
    return find_frequent_emails(Dataset(spark, data_dir).silver())
