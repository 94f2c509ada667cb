"""Company-level reports: geographic footprint, head offices and shared addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    has_company,
    has_email,
    has_street_address,
    has_tax_id,
    is_active,
    is_head_office,
    municipality_number,
)
from registry_lake.registry import CNPJ, CNPJ_PARTS, COMPANY, HEAD_OFFICE_FLAG, STATUS
from registry_lake.sources.scratch import materialize


def summarize_companies(gold: DataFrame) -> DataFrame:
    """Return one row per company with its size, active geographic footprint and head office."""
    return (
        gold.filter(has_tax_id())
        .groupBy(COMPANY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_active()).alias("n_active"),
            F.count_distinct(F.when(is_active(), F.col("uf"))).alias("n_states"),
            F.count_distinct(F.when(is_active(), municipality_number())).alias(
                "n_municipalities"
            ),
            F.min("data_inicio_atividade").alias("first_opened"),
            _head_office_agg(CNPJ, "nome_fantasia", "uf").alias("head"),
        )
        .withColumns(
            {
                "head_office_cnpj": F.col("head")[CNPJ],
                "head_office_name": F.col("head.nome_fantasia"),
                "head_office_uf": F.col("head.uf"),
            }
        )
        .drop("head")
    )


def attach_head_offices(gold: DataFrame) -> DataFrame:
    """Return each active branch's ID, ``uf`` and ``city``, plus its head office struct ``head``.

    Head offices are selected by aggregation and materialized before the join, so Spark can either
    broadcast them or split the skewed partition of a company with many branches.
    """
    offices = materialize(
        gold.filter(has_tax_id() & (is_head_office() | is_active())).select(
            *CNPJ_PARTS,
            HEAD_OFFICE_FLAG,
            CNPJ,
            STATUS,
            "uf",
            municipality_number().alias("city"),
        )
    )
    head_offices = materialize(
        offices.filter(is_head_office())
        .groupBy(COMPANY)
        .agg(_head_office_agg(CNPJ, STATUS, "uf", "city").alias("head"))
    )
    branches = offices.filter(~is_head_office()).select(*CNPJ_PARTS, "uf", "city")
    return branches.join(head_offices, COMPANY, "left")


def compare_branches_to_head_offices(gold: DataFrame) -> DataFrame:
    """Return each active branch with its head office's ID, status and relative location."""
    head_office = F.col("head")
    relation = (
        F.when(head_office.isNull(), "no_head_office")
        .when(head_office["city"] == F.col("city"), "same_city")
        .when(head_office["uf"] == F.col("uf"), "same_state")
        .when(head_office["uf"] != F.col("uf"), "other_state")
        .otherwise("unknown")
    )
    return attach_head_offices(gold).select(
        *CNPJ_PARTS,
        head_office[CNPJ].alias("head_office_cnpj"),
        head_office[STATUS].alias("head_office_status"),
        relation.alias("relation"),
    )


def find_shared_addresses(gold: DataFrame) -> DataFrame:
    """Find postal code and street number pairs shared by multiple active companies."""
    return (
        gold.filter(is_active() & has_company() & has_street_address())
        .groupBy("cep", "numero")
        .agg(
            F.count_distinct(COMPANY).alias("n_companies"),
            F.count("*").alias("n_establishments"),
            F.count_distinct(F.when(has_email(), F.col("email"))).alias("n_emails"),
        )
        .filter("n_companies > 1")
    )


def company_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate establishments into one record per company."""
    return summarize_companies(Dataset(spark, data_dir).gold())


def branch_head_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each active branch's head office is located elsewhere, closed or missing."""
    return compare_branches_to_head_offices(Dataset(spark, data_dir).gold())


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street addresses where several active companies are registered."""
    return find_shared_addresses(Dataset(spark, data_dir).gold())


def _head_office_agg(*columns: str) -> Column:
    """Build an aggregate taking ``columns`` from the lowest-numbered head office of any status."""
    return F.min(F.when(is_head_office(), F.struct("cnpj_ordem", "cnpj_dv", *columns)))
