"""State-level reports: rollup totals, a status crosstab and the establishment directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    activity_division,
    has_company,
    is_active,
    is_head_office,
    municipality_number,
    state_code,
)
from registry_lake.lake import Lake
from registry_lake.registry import (
    CNPJ,
    COMPANY,
    HEAD_OFFICE_FLAG,
    MUNICIPALITIES,
    MUNICIPALITY,
    STATUS,
    STATUS_NAMES,
    UNKNOWN_STATUS,
)
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.scratch import materialize
from registry_lake.sources.tables import Table

NO_STATE = "ND"

DIRECTORY_COLUMNS = (
    CNPJ,
    HEAD_OFFICE_FLAG,
    "nome_fantasia",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "txtmunicipio",
)


def roll_up_active(gold: DataFrame) -> DataFrame:
    """Roll up active establishment, head office and company counts by state and division."""
    measures = ["n_establishments", "head_offices", "n_companies"]
    level = (
        F.when(F.grouping("uf") == 1, "total")
        .when(F.grouping("division") == 1, "state")
        .otherwise("division")
    )
    totals = (
        gold.filter(is_active())
        .select(
            "uf",
            activity_division().alias("division"),
            F.when(has_company(), F.col(COMPANY)).alias("company"),
            is_head_office().alias("is_head_office"),
        )
        .rollup("uf", "division")
        .agg(
            level.alias("level"),
            F.count("*").alias("n_establishments"),
            F.count_if("is_head_office").alias("head_offices"),
            F.count_distinct("company").alias("n_companies"),
        )
    )
    # A rollup of empty input returns no rows, but the report must always have a grand total row.
    grand_total = create_literal_df(gold.sparkSession, [("total",)], "level string")
    return (
        totals.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", "uf", "division")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )


def tabulate_statuses(gold: DataFrame) -> DataFrame:
    """Count gold rows by state and head-office flag, pivoted on registration status."""
    status_counts = [
        F.count_if(F.col(STATUS) == status).alias(status.lower().replace(" ", "_"))
        for status in (*STATUS_NAMES.values(), UNKNOWN_STATUS)
    ]
    return (
        gold.groupBy("uf", HEAD_OFFICE_FLAG)
        .agg(*status_counts, F.count("*").alias("n_rows"))
        .withColumn("active_share", F.col("ativa") / F.col("n_rows"))
    )


def publish_directory(
    lake: Lake, establishments: DataFrame, municipalities: DataFrame
) -> Table:
    """Overwrite ``extracts/directory`` with the active establishments, partitioned by state.

    Rows without a two-letter state code go to the ``ND`` partition. Rebalancing limits the file
    count for small states and splits large states across multiple tasks.
    """
    state = F.coalesce(state_code(), F.lit(NO_STATE))
    directory = (
        establishments.filter(is_active())
        .withColumn(MUNICIPALITY, municipality_number())
        .join(municipalities.select(MUNICIPALITY, "txtmunicipio"), MUNICIPALITY, "left")
        .select(state.alias("uf"), *DIRECTORY_COLUMNS)
    )
    table = lake.table("extracts", "directory")
    table.overwrite(directory.hint("rebalance", "uf"), partition_by=["uf"])
    return table


def active_companies_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active establishments and companies at activity division, state and national level."""
    return roll_up_active(Dataset(spark, data_dir).gold())


def status_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate current establishments by state and flag against registration status."""
    return tabulate_statuses(Dataset(spark, data_dir).gold())


def state_extracts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the directory of active establishments by state and read it back."""
    dataset = Dataset(spark, data_dir)
    municipalities = materialize(dataset.gold(MUNICIPALITIES))
    return publish_directory(
        Lake.open(spark, lake_dir), dataset.gold(), municipalities
    ).read()
