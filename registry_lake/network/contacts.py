"""Companies linked by a shared e-mail address or phone number."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import has_company, has_email
from registry_lake.operators.components import connected_components, shared_links
from registry_lake.operators.distances import nearest_sources
from registry_lake.registry import COMPANY, STATUS, UNFIT
from registry_lake.sources.scratch import materialize

MIN_PHONE_DIGITS = 8


def list_contacts(silver: DataFrame) -> DataFrame:
    """Return company-contact pairs as ``(node, link)`` rows, excluding placeholder contacts."""
    phone = F.col("telefone_1")
    is_valid = (F.length(phone) >= MIN_PHONE_DIGITS) & (
        F.replace(phone, phone.substr(1, 1)) != ""
    )
    contacts = F.array(
        F.when(has_email(), F.concat(F.lit("mail:"), "email")),
        F.when(is_valid, F.concat(F.lit("tel:"), "ddd_1", F.lit(":"), phone)),
    )
    return (
        silver.filter(has_company())
        .select(F.col(COMPANY).alias("node"), F.explode(contacts).alias("link"))
        .filter("link IS NOT NULL")
    )


def group_companies(silver: DataFrame) -> DataFrame:
    """Return each company with the ID (smallest member) and size of its connected component."""
    components = connected_components(
        shared_links(list_contacts(silver)).select("node", "hub")
    )
    groups = materialize(
        components.groupBy("component").agg(
            F.min("node").alias("first"), F.count("*").alias("size")
        )
    )
    linked_companies = components.join(groups, "component").withColumnRenamed(
        "node", COMPANY
    )
    return (
        silver.filter(has_company())
        .select(COMPANY)
        .distinct()
        .join(linked_companies, COMPANY, "left")
        .select(
            COMPANY,
            F.coalesce("first", COMPANY).alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def compute_distance_to_unfit(silver: DataFrame, as_of: date | None) -> DataFrame:
    """Compute each company's hop count to the nearest one that is unfit in snapshot ``as_of``."""
    unfit = silver.filter(
        has_company() & (F.col(SNAPSHOT) == as_of) & (F.col(STATUS) == UNFIT)
    )
    distances = nearest_sources(
        list_contacts(silver), unfit.select(F.col(COMPANY).alias("node"))
    )
    return distances.toDF(COMPANY, "hops", "nearest_unfit")


def linked_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that share contacts, directly or transitively."""
    return group_companies(Dataset(spark, data_dir).silver())


def hops_to_unfit_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop counts to the nearest unfit company for compliance screening."""
    dataset = Dataset(spark, data_dir)
    return compute_distance_to_unfit(dataset.silver(), dataset.latest_snapshot())
