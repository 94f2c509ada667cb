"""Validation of cleaned records: tax IDs, consistency rules and municipality codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset, clean_snapshots
from registry_lake.functions.cleaning import digits_only, plain_letters
from registry_lake.functions.cnpj import check_digits
from registry_lake.functions.establishment import (
    has_postal_code,
    is_active,
    municipality_number,
)
from registry_lake.lake import Lake
from registry_lake.registry import (
    CNPJ,
    CNPJ_PARTS,
    ESTABLISHMENTS,
    MUNICIPALITIES,
    MUNICIPALITY,
)
from registry_lake.sources.scratch import materialize

VALID = "valid"


def add_tax_id_verdict(df: DataFrame) -> DataFrame:
    """Add the ``expected_dv`` check digits and a ``verdict`` to rows with cleaned tax ID parts."""
    root, branch, actual_dv = map(F.col, CNPJ_PARTS)
    has_all_parts = F.coalesce(
        (root != "") & (branch != "") & (actual_dv != ""), F.lit(False)
    )
    has_valid_lengths = (
        (F.length(root) == 8) & (F.length(branch) == 4) & (F.length(actual_dv) == 2)
    )
    validation_result = (
        F.when(~has_all_parts, "missing_part")
        .when(~has_valid_lengths, "bad_length")
        .when(actual_dv != F.col("expected_dv"), "bad_check_digits")
        .otherwise(VALID)
    )
    return df.withColumn("expected_dv", check_digits(root, branch)).withColumn(
        "verdict", validation_result
    )


def validate_tax_ids(lake: Lake, raw: DataFrame) -> DataFrame:
    """Validate each distinct tax ID and write the failing silver rows to ``quarantine/tax_ids``.

    Only the ID columns are cleaned for validation; the rest are cleaned only for rows that fail.
    """
    df = raw.withColumns({part: digits_only(F.col(part)) for part in CNPJ_PARTS})
    # Filter with explode to block predicate pushdown, which would re-clean the ID for every digit.
    failure_reason = F.explode(F.array_remove(F.array("verdict"), VALID))
    invalid_rows = (
        add_tax_id_verdict(df).withColumn("verdict", failure_reason).hint("rebalance")
    )
    lake.table("quarantine", "tax_ids").overwrite(
        clean_snapshots(invalid_rows, carry=["expected_dv", "verdict"])
    )
    return add_tax_id_verdict(df.groupBy(*CNPJ_PARTS).agg(F.count("*").alias("n_rows")))


def find_violations(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count the rows that violate each rule, per snapshot and tax ID.

    ``municipalities`` holds the silver rows for the same snapshots. A municipality's expected
    state is the most frequent one among its establishments in that snapshot.
    """
    df = silver.withColumn(MUNICIPALITY, municipality_number())
    join_keys = [SNAPSHOT, MUNICIPALITY]
    opening_date = F.col("data_inicio_atividade")
    status_date = F.col("data_situacao_cadastral")
    frequency_sort_key = F.when(
        F.col("uf").isNotNull(), F.struct(-F.col("count"), "uf")
    )
    known_codes = municipalities.select(*join_keys, F.lit(True).alias("listed"))
    municipality_lookup = materialize(
        df.groupBy(*join_keys, "uf")
        .count()
        .unionByName(known_codes, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.min_by("uf", frequency_sort_key).alias("usual_uf"),
            F.max("listed").alias("listed"),
        )
    )
    violation_conditions = {
        "future_date": F.greatest(opening_date, status_date) > F.col(SNAPSHOT),
        "status_before_opening": status_date < opening_date,
        "bad_postal_code": ~has_postal_code(),
        "unknown_municipality": F.col("listed").isNull(),
        "state_mismatch": F.col("uf") != F.col("usual_uf"),
    }
    violations = F.array(
        *(F.when(condition, rule) for rule, condition in violation_conditions.items())
    )
    return (
        df.join(municipality_lookup, join_keys, "left")
        .select(SNAPSHOT, CNPJ, F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
        .groupBy(SNAPSHOT, CNPJ, "rule")
        .agg(F.count("*").alias("n_rows"))
    )


def find_orphans(establishments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Find codes in gold establishments that match no gold municipality, with the reason."""
    reason = (
        F.when(F.coalesce(MUNICIPALITY, F.lit("")) == "", "missing")
        .when(F.col("number").isNull(), "not_numeric")
        .otherwise("unknown_code")
    )
    known_codes = municipalities.select(F.col(MUNICIPALITY).alias("known"))
    # An anti join would be pushed below the aggregation and run per row instead of per code.
    return (
        establishments.groupBy(MUNICIPALITY)
        .agg(F.count("*").alias("n_rows"), F.count_if(is_active()).alias("n_active"))
        .withColumn("number", municipality_number())
        .join(known_codes, F.col("number") == F.col("known"), "left")
        .filter("known IS NULL")
        .select(MUNICIPALITY, reason.alias("reason"), "n_rows", "n_active")
    )


def find_ambiguous_municipality_names(
    establishments: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Find gold municipalities with duplicate or near-duplicate names.

    A report by name includes the active establishments of ``n_namesakes`` other codes with exactly
    the same name. It omits those of ``n_variants`` codes whose name differs only in accents, spaces
    or punctuation.
    """
    name_column = "txtmunicipio"
    n_active = F.col("n_active")
    active_counts = (
        establishments.filter(is_active())
        .groupBy(municipality_number().alias(MUNICIPALITY))
        .agg(F.count("*").alias("n_active"))
    )
    municipality_counts = materialize(
        municipalities.select(
            MUNICIPALITY,
            name_column,
            plain_letters(F.col(name_column)).alias("plain_name"),
        )
        .dropna()
        .join(active_counts, MUNICIPALITY, "left")
        .fillna(0, "n_active")
    )

    def aggregate_totals(group_column: str, alias: str) -> DataFrame:
        totals = F.struct(F.count("*").alias("codes"), F.sum(n_active).alias("active"))
        return municipality_counts.groupBy(group_column).agg(totals.alias(alias))

    exact_totals = F.col("same")
    normalized_totals = F.col("alike")
    return (
        municipality_counts.join(aggregate_totals(name_column, "same"), name_column)
        .join(aggregate_totals("plain_name", "alike"), "plain_name")
        .filter(normalized_totals["codes"] > 1)
        .select(
            MUNICIPALITY,
            name_column,
            n_active,
            (exact_totals["codes"] - 1).alias("n_namesakes"),
            (exact_totals["active"] - n_active).alias("n_active_added"),
            (normalized_totals["codes"] - exact_totals["codes"]).alias("n_variants"),
            (normalized_totals["active"] - exact_totals["active"]).alias(
                "n_active_missed"
            ),
        )
    )


def cnpj_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the length and check digits of every tax ID and quarantine the rows that fail."""
    raw = Dataset(spark, data_dir).read(ESTABLISHMENTS.name)
    return validate_tax_ids(Lake.open(spark, lake_dir), raw)


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records that are inconsistent internally or with their snapshot's municipalities."""
    dataset = Dataset(spark, data_dir)
    return find_violations(dataset.silver(), dataset.silver(MUNICIPALITIES))


def orphan_municipality_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the establishments excluded from municipality reports, grouped by invalid code."""
    dataset = Dataset(spark, data_dir)
    return find_orphans(dataset.gold(), dataset.gold(MUNICIPALITIES))


def municipality_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that a report by name would conflate or miss as spelling variants."""
    dataset = Dataset(spark, data_dir)
    return find_ambiguous_municipality_names(
        dataset.gold(), dataset.gold(MUNICIPALITIES)
    )
