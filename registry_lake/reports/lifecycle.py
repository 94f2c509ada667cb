"""Establishment lifecycle reports: openings, status transitions, relocations and closures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import municipality_number
from registry_lake.operators.timeline import (
    key_history_window,
    pair_with_previous,
    deduplicate_snapshots,
)
from registry_lake.registry import (
    CLOSED,
    ESTABLISHMENTS,
    HEAD_OFFICE_FLAG,
    MUNICIPALITIES,
    MUNICIPALITY,
    STATUS,
)

ABSENT = "AUSENTE"
OPENED = "data_inicio_atividade"


def count_transitions(silver: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Count status transitions between consecutive snapshots; a missing key is ``AUSENTE``."""
    key = ESTABLISHMENTS.key
    n = F.col("n_establishments")
    return (
        pair_with_previous(deduplicate_snapshots(silver, key), key, STATUS, snapshots)
        .filter(F.col(SNAPSHOT) > min(snapshots, default=None))
        .fillna(ABSENT, ["old", "new"])
        .groupBy(
            SNAPSHOT, F.col("old").alias("from_status"), F.col("new").alias("to_status")
        )
        .agg(F.count("*").alias("n_establishments"))
        .withColumn(
            "share", n / F.sum(n).over(Window.partitionBy(SNAPSHOT, "from_status"))
        )
    )


def count_relocations(silver: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count relocations and net flow by origin and destination municipality."""
    key = ESTABLISHMENTS.key
    endpoint_cols = ["from_id", "to_id"]
    pair_window = Window.partitionBy(
        F.least(*endpoint_cols), F.greatest(*endpoint_cols)
    )
    name_lookup = municipalities.select(MUNICIPALITY, "txtmunicipio")
    return (
        deduplicate_snapshots(silver, key)
        .withColumn("to_id", municipality_number())
        .filter("to_id IS NOT NULL")
        .withColumn("from_id", F.lag("to_id").over(key_history_window(key)))
        .filter("from_id <> to_id")
        .groupBy("from_id", "to_id")
        .agg(F.count("*").alias("n_moves"))
        .withColumn(
            "net_moves", 2 * F.col("n_moves") - F.sum("n_moves").over(pair_window)
        )
        .join(name_lookup.toDF("from_id", "from_name"), "from_id", "left")
        .join(name_lookup.toDF("to_id", "to_name"), "to_id", "left")
        .select("from_id", "to_id", "from_name", "to_name", "n_moves", "net_moves")
    )


def count_openings(gold: DataFrame, as_of: date | None) -> DataFrame:
    """Count openings, closures and the running net total by state and month up to ``as_of``."""
    cumulative_window = Window.partitionBy("uf").orderBy("month")
    return (
        gold.filter(F.col(OPENED) <= as_of)
        .select(
            "uf",
            F.posexplode(F.array(OPENED, _closing_date(as_of))).alias(
                "is_closure", "day"
            ),
        )
        .filter("day IS NOT NULL")
        .groupBy("uf", F.trunc("day", "month").alias("month"))
        .agg(
            F.sum(1 - F.col("is_closure")).alias("n_opened"),
            F.sum("is_closure").alias("n_closed"),
        )
        .withColumn(
            "stock",
            F.sum(F.col("n_opened") - F.col("n_closed")).over(cumulative_window),
        )
    )


def estimate_survival(gold: DataFrame, as_of: date | None) -> DataFrame:
    """Estimate Kaplan-Meier survival curves in whole years, by opening year and head-office flag.

    Establishments that are not closed are right-censored at ``as_of``. Closed establishments
    without a valid closing date are excluded.
    """
    closed_on = _closing_date(as_of)
    age = F.floor(F.datediff(F.coalesce(closed_on, F.lit(as_of)), OPENED) / 365).cast(
        "int"
    )
    cohort_window = Window.partitionBy("opening_year", HEAD_OFFICE_FLAG)
    n_at_risk = F.sum("n_of_age").over(cohort_window.orderBy(F.desc("age_years")))
    hazard = F.col("n_closed") / F.col("n_at_risk")
    survival = F.product(1 - hazard).over(cohort_window.orderBy("age_years"))
    return (
        gold.filter(
            (F.col(OPENED) <= as_of)
            & ((F.col(STATUS) != CLOSED) | closed_on.isNotNull())
        )
        .groupBy(
            F.year(OPENED).alias("opening_year"),
            HEAD_OFFICE_FLAG,
            age.alias("age_years"),
        )
        .agg(F.count("*").alias("n_of_age"), F.count(closed_on).alias("n_closed"))
        .withColumn("n_at_risk", n_at_risk)
        .select("opening_year", HEAD_OFFICE_FLAG, "age_years", "n_at_risk", "n_closed")
        .withColumn("survival", survival)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month status transitions, including added and removed establishments."""
    dataset = Dataset(spark, data_dir)
    return count_transitions(dataset.silver(), dataset.snapshots())


def relocation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the establishments that moved between municipalities, with each pair's net flow."""
    dataset = Dataset(spark, data_dir)
    return count_relocations(dataset.silver(), dataset.gold(MUNICIPALITIES))


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's monthly time series of openings, closures and the running net total."""
    dataset = Dataset(spark, data_dir)
    return count_openings(dataset.gold(), dataset.latest_snapshot())


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for head offices and branches by opening year."""
    dataset = Dataset(spark, data_dir)
    return estimate_survival(dataset.gold(), dataset.latest_snapshot())


def _closing_date(as_of: date | None) -> Column:
    """Return the closing date if closed between the opening date and ``as_of``, otherwise null."""
    status_date = F.col("data_situacao_cadastral")
    return F.when(
        (F.col(STATUS) == CLOSED) & status_date.between(F.col(OPENED), F.lit(as_of)),
        status_date,
    )
