"""Economic activity reports: top activities, an activity bridge table and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    activity_codes,
    has_company,
    is_active,
    main_activity,
    municipality_number,
)
from registry_lake.lake import Lake
from registry_lake.operators.changes import is_key_complete
from registry_lake.operators.itemsets import frequent_itemsets
from registry_lake.registry import COMPANY, ESTABLISHMENTS, MUNICIPALITY
from registry_lake.sources.scratch import materialize

MAIN_ACTIVITY = "cnae_fiscal_principal"


def count_activities(gold: DataFrame) -> DataFrame:
    """Count active establishments by municipality number and well-formed main activity code."""
    return (
        gold.filter(is_active())
        .select(
            municipality_number().alias(MUNICIPALITY),
            main_activity().alias(MAIN_ACTIVITY),
        )
        .dropna()
        .groupBy(MUNICIPALITY, MAIN_ACTIVITY)
        .agg(F.count("*").alias("n_establishments"))
    )


def rank_activities(gold: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` main activities per municipality, breaking ties by lowest code.

    The location quotient is the activity's share in the city divided by its national share.
    """
    counts = materialize(count_activities(gold))
    n = F.col("n_establishments")
    city_window = Window.partitionBy(MUNICIPALITY).orderBy(n.desc(), MAIN_ACTIVITY)
    city_share = n / F.col("city_total")
    national_share = F.col("activity_total") / counts.agg(F.sum(n)).scalar()
    return (
        counts.withColumn("activity_rank", F.row_number().over(city_window))
        .filter(F.col("activity_rank") <= top_n)
        .join(
            counts.groupBy(MUNICIPALITY).agg(F.sum(n).alias("city_total")), MUNICIPALITY
        )
        .join(
            counts.groupBy(MAIN_ACTIVITY).agg(F.sum(n).alias("activity_total")),
            MAIN_ACTIVITY,
        )
        .select(
            MUNICIPALITY,
            "activity_rank",
            MAIN_ACTIVITY,
            n,
            city_share.alias("city_share"),
            (city_share / national_share).alias("location_quotient"),
        )
    )


def unfold_activities(gold: DataFrame) -> DataFrame:
    """Explode each establishment with a complete key into one row per distinct activity code."""
    key = ESTABLISHMENTS.key
    return (
        gold.filter(is_key_complete(key))
        .withColumn("cnae", F.explode(activity_codes()))
        .select(
            *key,
            "cnae",
            F.col("cnae").eqNullSafe(F.col(MAIN_ACTIVITY)).alias("is_main")
        )
    )


def find_frequent_activity_sets(
    silver: DataFrame,
    min_companies: int = 5,
    support_divisor: int = 1000,
    max_codes: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two or more activity codes, with one basket per company.

    An itemset must occur in at least ``min_companies`` companies and have a support of at least
    ``1 / support_divisor`` among companies with a code. A basket contains the codes from all of
    the company's rows.
    """
    basket_items = materialize(
        silver.filter(has_company())
        .select(
            F.col(COMPANY).alias("basket"), F.explode(activity_codes()).alias("item")
        )
        .withColumn("item", F.col("item").cast("int"))
        .distinct()
    )
    n_companies = basket_items.select("basket").distinct().count()
    min_count = max(
        min_companies, (n_companies + support_divisor - 1) // support_divisor
    )
    codes = F.transform("items", lambda code: F.lpad(code.cast("string"), 7, "0"))
    return (
        frequent_itemsets(basket_items, min_count, max_codes)
        .filter(F.size("items") > 1)
        .select(
            F.array_join(codes, ",").alias("codes"),
            F.size("items").alias("n_codes"),
            F.col("n_baskets").alias("n_companies"),
            (F.col("n_baskets") / n_companies).alias("support"),
        )
    )


def top_activities_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five activities per municipality with their location quotients."""
    return rank_activities(Dataset(spark, data_dir).gold())


def establishment_activities(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the bridge table linking establishments to all their activity codes."""
    table = Lake.open(spark, lake_dir).table("extracts", "activities")
    return table.read(
        table.overwrite(unfold_activities(Dataset(spark, data_dir).gold()))
    )


def activity_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of two to four activity codes that companies often register together."""
    return find_frequent_activity_sets(Dataset(spark, data_dir).silver())
