"""Publish named reports from the gold tables maintained by the monthly job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import LAST_SEEN
from registry_lake.dataset import Dataset
from registry_lake.functions.dates import utc_date
from registry_lake.lake import Lake
from registry_lake.models.city_clusters import cluster_profiles, profile_cities
from registry_lake.network.control import rank_control
from registry_lake.network.successors import find_successors
from registry_lake.plans.monthly import REQUESTED_MONTHS, backfill
from registry_lake.quality.keys import find_head_office_conflicts
from registry_lake.quality.postal_codes import suggest_municipalities
from registry_lake.quality.records import (
    find_ambiguous_municipality_names,
    find_orphans,
)
from registry_lake.registry import (
    COMPANY,
    ESTABLISHMENTS,
    HEAD_OFFICE_FLAG,
    MUNICIPALITIES,
    MUNICIPALITY,
)
from registry_lake.reports import activities, companies, lifecycle, offices, states
from registry_lake.session import run_concurrently


@dataclass(frozen=True)
class StoredGold:
    """Gold inputs for reports. A missing or unreadable table raises and is never rebuilt."""

    lake: Lake

    @property
    def sites(self) -> DataFrame:
        """The gold establishments table."""
        return self.lake.read_gold(ESTABLISHMENTS)

    @property
    def cities(self) -> DataFrame:
        """The gold municipalities table."""
        return self.lake.read_gold(MUNICIPALITIES)

    @property
    def as_of(self) -> date | None:
        """The UTC date of the latest run that loaded establishments."""
        return (
            self.lake.gold(ESTABLISHMENTS)
            .read()
            .agg(utc_date(F.max(LAST_SEEN)))
            .first()[0]
        )


REPORTS: dict[str, Callable[[StoredGold], DataFrame]] = {
    "office_counts": lambda gold: offices.count_offices(gold.sites, gold.cities),
    "office_counts_by_city": lambda gold: offices.rank_cities(gold.sites, gold.cities),
    "status_by_state": lambda gold: states.tabulate_statuses(gold.sites),
    "active_companies_rollup": lambda gold: states.roll_up_active(gold.sites),
    "company_footprint": lambda gold: companies.summarize_companies(gold.sites),
    "branch_head_offices": lambda gold: companies.compare_branches_to_head_offices(
        gold.sites
    ),
    "shared_addresses": lambda gold: companies.find_shared_addresses(gold.sites),
    "top_activities_by_city": lambda gold: activities.rank_activities(gold.sites),
    "establishment_activities": lambda gold: activities.unfold_activities(gold.sites),
    "openings_and_closures": lambda gold: lifecycle.count_openings(
        gold.sites, gold.as_of
    ),
    "cohort_survival": lambda gold: lifecycle.estimate_survival(gold.sites, gold.as_of),
    "head_office_conflicts": lambda gold: find_head_office_conflicts(gold.sites),
    "orphan_municipality_codes": lambda gold: find_orphans(gold.sites, gold.cities),
    "municipality_namesakes": lambda gold: find_ambiguous_municipality_names(
        gold.sites, gold.cities
    ),
    "municipality_from_postal_code": lambda gold: suggest_municipalities(
        gold.sites, gold.cities
    ),
    "city_control_rank": lambda gold: rank_control(gold.sites),
    "possible_reregistrations": lambda gold: find_successors(gold.sites),
    "city_activity_clusters": lambda gold: cluster_profiles(profile_cities(gold.sites)),
}

# Reports published by default, mapped to their key columns.
MONTHLY_REPORTS = {
    "office_counts_by_city": (MUNICIPALITY,),
    "status_by_state": ("uf", HEAD_OFFICE_FLAG),
    "active_companies_rollup": ("level", "uf", "division"),
    "company_footprint": (COMPANY,),
}


def publish_reports(
    spark: SparkSession, lake_dir: str, names: Sequence[str] = tuple(MONTHLY_REPORTS)
) -> dict[str, DataFrame]:
    """Build each report from current gold, overwrite ``reports/<name>`` and read it back."""
    if unknown := sorted(set(names) - REPORTS.keys()):
        raise ValueError(f"no such reports: {unknown}")
    lake, names = Lake(spark, lake_dir), list(dict.fromkeys(names))

    def publish(name: str) -> DataFrame:
        table = lake.table("reports", name)
        return table.read(table.overwrite(REPORTS[name](StoredGold(lake))))

    reports = run_concurrently(spark, *(partial(publish, name) for name in names))
    return dict(zip(names, reports, strict=True))


def unpivot_metrics(name: str, report: DataFrame, key: Sequence[str]) -> DataFrame:
    """Unpivot a report's bigint measures to a common long format with up to three key columns."""
    padded_key = [*map(F.col, key), *[F.lit(None)] * (3 - len(key))]
    key_cols = [
        part.cast("string").alias(f"key_{i}") for i, part in enumerate(padded_key, 1)
    ]
    measures = [
        col for col, dtype in report.dtypes if dtype == "bigint" and col not in key
    ]
    return report.unpivot(
        [F.lit(name).alias("report"), *key_cols], measures, "measure", "value"
    )


def stored_gold_reports(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill three months, publish four reports from stored gold and return their metrics."""
    lake = Lake.open(spark, lake_dir)
    backfill(
        lake, Dataset(spark, data_dir).landing_for(REQUESTED_MONTHS), REQUESTED_MONTHS
    )
    reports = publish_reports(spark, lake.root)
    metrics = (
        unpivot_metrics(name, reports[name], key)
        for name, key in MONTHLY_REPORTS.items()
    )
    return reduce(DataFrame.unionByName, metrics)
