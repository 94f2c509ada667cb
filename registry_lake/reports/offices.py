"""Active head office and branch counts by city.

Establishments are pre-aggregated by municipality before the join to municipality names, so large
cities do not cause join skew.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    is_active,
    is_head_office,
    municipality_number,
)
from registry_lake.lake import Lake
from registry_lake.operators.changes import is_key_complete
from registry_lake.operators.ranking import with_rank
from registry_lake.operators.timeline import (
    full_key_history_window,
    rebuild_current_state,
    replay_upserts,
)
from registry_lake.plans.gold import rebuild_gold
from registry_lake.registry import (
    ACTIVE,
    BRANCH,
    CNPJ_PARTS,
    ESTABLISHMENTS,
    HEAD_OFFICE,
    HEAD_OFFICE_FLAG,
    MUNICIPALITIES,
    MUNICIPALITY,
    REGISTRY,
    STATUS,
)
from registry_lake.session import run_concurrently
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.scratch import materialize

DEFAULT_CITY = "SAO PAULO"


def count_offices(
    establishments: DataFrame,
    municipalities: DataFrame,
    city: str = DEFAULT_CITY,
    status: str = ACTIVE,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count a city's gold establishments with the given status by head-office flag.

    The city name must match exactly, including accents, and all municipality codes with that name
    are counted. ``per`` lists additional join and grouping columns, which both tables must have.
    """
    city_codes = municipalities.filter(F.col("txtmunicipio") == city).select(
        *per, MUNICIPALITY
    )
    return (
        establishments.filter(F.col(STATUS) == status)
        .groupBy(*per, MUNICIPALITY, HEAD_OFFICE_FLAG)
        .count()
        .withColumn(MUNICIPALITY, municipality_number())
        .join(city_codes, [*per, MUNICIPALITY])
        .groupBy(*per, HEAD_OFFICE_FLAG)
        .agg(F.sum("count").alias("quantidade"))
    )


def rank_cities(establishments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count active head offices and branches for every known municipality and rank by the total."""
    counts = (
        establishments.filter(is_active())
        .groupBy(municipality_number().alias(MUNICIPALITY))
        .agg(
            F.count_if(is_head_office()).alias("head_offices"),
            F.count("*").alias("total"),
        )
    )
    cities = materialize(
        municipalities.filter(F.col(MUNICIPALITY).isNotNull())
        .select(MUNICIPALITY, "txtmunicipio")
        .join(counts, MUNICIPALITY, "left")
        .fillna(0, ["head_offices", "total"])
    )
    branches = (F.col("total") - F.col("head_offices")).alias("branches")
    return with_rank(cities, "total", "city_rank").select(
        MUNICIPALITY, "txtmunicipio", "head_offices", branches, "city_rank"
    )


def count_offices_as_of(
    establishments: DataFrame,
    municipalities: DataFrame,
    as_of_dates: Sequence[date],
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Compute a city's point-in-time office counts for each date from all silver snapshots."""
    exploded_dates = F.explode(F.lit(list(as_of_dates)).cast("array<date>"))

    def expand_by_date(versions: DataFrame) -> DataFrame:
        return versions.withColumn("day", exploded_dates).filter(
            f"day >= {SNAPSHOT} AND (replaced_on IS NULL OR day < replaced_on)"
        )

    counts = count_offices(
        expand_by_date(replay_upserts(establishments, ESTABLISHMENTS.key)),
        expand_by_date(replay_upserts(municipalities, MUNICIPALITIES.key)),
        city,
        per=["day"],
    )
    zero_counts = create_literal_df(
        establishments.sparkSession,
        [(day, flag, 0) for day in as_of_dates for flag in (HEAD_OFFICE, BRANCH)],
        counts.schema,
    )
    prev_count = F.lag("quantidade").over(
        Window.partitionBy(HEAD_OFFICE_FLAG).orderBy(SNAPSHOT)
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(F.col("day").alias(SNAPSHOT), HEAD_OFFICE_FLAG)
        .agg(F.sum("quantidade").alias("quantidade"))
        .withColumn("delta", F.col("quantidade") - prev_count)
    )


def reconcile_offices(
    silver: DataFrame,
    municipalities: DataFrame,
    latest_date: date | None,
    city: str = DEFAULT_CITY,
) -> DataFrame:
    """Break down a city's office counts by the reason each row is in gold.

    Only ``n_listed`` rows are in the ``latest_date`` snapshot. The others inflate the report: the
    establishment's head-office flag changed, it was removed from the registry, or it has a null
    key column and is reinserted on every run.
    """
    key = ESTABLISHMENTS.key
    is_listed = F.max(SNAPSHOT).over(full_key_history_window(key)) == latest_date
    # An ID has at most two gold rows, or two per snapshot if any part of it is null.
    id_is_listed = F.bool_or("listed").over(Window.partitionBy(*CNPJ_PARTS))
    reason = (
        F.when(~is_key_complete(key), "incomplete_key")
        .when(F.col("listed"), "listed")
        .when(id_is_listed, "flag_changed")
        .otherwise("vanished")
    )
    reason_counts = [
        F.sum(F.when(F.col("reason") == name, F.col("count")).otherwise(0)).alias(
            f"n_{name}"
        )
        for name in ("listed", "flag_changed", "vanished", "incomplete_key")
    ]
    return (
        rebuild_current_state(silver, key, listed=is_listed)
        .withColumn("reason", reason)
        .filter(is_active())
        .groupBy(municipality_number().alias(MUNICIPALITY), HEAD_OFFICE_FLAG, "reason")
        .count()
        .join(municipalities.filter(F.col("txtmunicipio") == city), MUNICIPALITY)
        .groupBy(HEAD_OFFICE_FLAG)
        .agg(F.sum("count").alias("quantidade"), *reason_counts)
    )


def office_counts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild both gold tables and count the active head offices and branches in São Paulo."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.open(spark, lake_dir)
    rebuild_jobs = [
        partial(rebuild_gold, lake, spec, dataset.silver(spec)) for spec in REGISTRY
    ]
    run_concurrently(spark, *rebuild_jobs)
    return count_offices(lake.read_gold(ESTABLISHMENTS), lake.read_gold(MUNICIPALITIES))


def office_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active head offices and branches for every municipality, with a national rank."""
    dataset = Dataset(spark, data_dir)
    return rank_cities(dataset.gold(), dataset.gold(MUNICIPALITIES))


def office_counts_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return São Paulo's counts after each monthly load, with the month-over-month change."""
    dataset = Dataset(spark, data_dir)
    return count_offices_as_of(
        dataset.silver(), dataset.silver(MUNICIPALITIES), dataset.snapshots()
    )


def office_counts_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile São Paulo's counts against the latest snapshot and classify the differences."""
    dataset = Dataset(spark, data_dir)
    return reconcile_offices(
        dataset.silver(), dataset.gold(MUNICIPALITIES), dataset.latest_snapshot()
    )
