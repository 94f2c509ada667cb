"""Anomaly scoring for updates, based on which fields change together."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.operators.ranking import with_rank
from registry_lake.operators.timeline import compare_fields
from registry_lake.registry import ESTABLISHMENTS
from registry_lake.sources.scratch import materialize, materialize_counted
from registry_lake.spec import TableSpec


def score_updates(silver: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each update with its ``changed_fields``, surprisal in bits (``surprise``) and rank.

    An update's probability is the fraction of all *other* updates that change exactly the same
    fields, smoothed towards the probability of that pattern if fields changed independently. A
    relocation therefore scores low even though it changes many address fields, and of two unique
    patterns the one whose fields change less often ranks first. ``n_alike`` is the number of
    updates with the same pattern.
    """
    updates, n_updates = materialize_counted(
        compare_fields(silver, spec.key, spec.attributes)
        .withColumn("changed_fields", F.array_join("changes.column_name", ","))
        .drop("changes")
    )
    fields = F.split("changed_fields", ",")
    patterns = updates.groupBy("changed_fields").agg(F.count("*").alias("n_alike"))

    # Safe to collect: at most one row per table column.
    change_counts = dict(
        patterns.select(F.explode(fields), "n_alike")
        .groupBy("col")
        .sum("n_alike")
        .collect()
    )
    rates = {
        name: (change_counts.get(name, 0) + 1) / (n_updates + 2)
        for name in spec.attributes
    }
    independent_prob = math.prod(
        F.when(F.array_contains(fields, name), rate).otherwise(1 - rate)
        for name, rate in rates.items()
    )
    surprisal = math.log2(max(n_updates, 1)) - F.log2(
        F.col("n_alike") - 1 + independent_prob
    )
    scored = patterns.withColumns(
        {"n_fields": F.size(fields), "surprise": F.round(surprisal, 3)}
    )
    ranked = materialize(
        with_rank(scored, "surprise", "unusual_rank", weight=F.col("n_alike"))
    )
    return updates.join(ranked, "changed_fields").select(
        *spec.key, SNAPSHOT, "previous_snapshot", *ranked.columns
    )


def unusual_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank monthly establishment updates by anomaly score for manual review."""
    return score_updates(Dataset(spark, data_dir).silver(), ESTABLISHMENTS)
