"""Detection of businesses that appear to continue under a new registration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    has_street_address,
    has_tax_id,
    is_active,
)
from registry_lake.operators.similarity import near_matches
from registry_lake.registry import ACTIVE, CLOSED, CNPJ, COMPANY, STATUS, UNFIT
from registry_lake.sources.scratch import materialize

MIN_NAME_LENGTH = 6


def find_successors(gold: DataFrame) -> DataFrame:
    """Match closed or unfit establishments to active ones of another company.

    A match has the same postal code and street number, and trade names within edit distance 2.
    Names are deduplicated per address before fuzzy matching. Companies are joined before their
    establishments to avoid generating establishment pairs within the same company.
    """
    address_cols = ["cep", "numero"]
    name_col = "nome_fantasia"
    candidates = materialize(
        gold.filter(
            has_tax_id()
            & has_street_address()
            & (F.length(name_col) >= MIN_NAME_LENGTH)
        )
        .filter(F.col(STATUS).isin(ACTIVE, CLOSED, UNFIT))
        .select(
            F.struct(*address_cols, name_col).alias("shop"),
            COMPANY,
            CNPJ,
            is_active().alias("active"),
        )
    )
    lapsed = (
        candidates.filter("NOT active")
        .drop("active")
        .toDF("left", "old_company", "old_cnpj")
    )
    active = (
        candidates.filter("active")
        .drop("active")
        .toDF("right", "new_company", "new_cnpj")
    )
    return (
        near_matches(
            lapsed.select("left.*").distinct(),
            active.select("right.*").distinct(),
            address_cols,
            name_col,
        )
        .join(lapsed.drop("old_cnpj").distinct(), "left")
        .join(active.drop("new_cnpj").distinct(), "right")
        .filter("old_company <> new_company")
        .join(lapsed, ["left", "old_company"])
        .join(active, ["right", "new_company"])
        .groupBy("old_cnpj", "new_cnpj")
        .agg(F.min("distance").alias("name_distance"))
    )


def possible_reregistrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match lapsed establishments to active ones with the same address and a similar name."""
    return find_successors(Dataset(spark, data_dir).gold())
