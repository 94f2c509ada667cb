"""Weighted voting classifier that predicts an activity division from trade name tokens.

Each token votes for its most frequent division, weighted by how specific it is to that division.
The model is a table with one row per token, so it grows with the vocabulary but never has to fit
on one machine, and a very frequent token costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import activity_division, has_company
from registry_lake.lake import Lake
from registry_lake.models.holdout import is_held_out, report_quality
from registry_lake.registry import COMPANY
from registry_lake.sources.scratch import materialize

NAME = "nome_fantasia"

# Token added to every name, so names with no known tokens fall back to the most frequent division.
ANY_NAME = ""


def build_examples(silver: DataFrame) -> DataFrame:
    """Return distinct (company, trade name, division) examples with a ``held_out`` flag."""
    return (
        silver.filter(has_company() & (F.col(NAME) != ""))
        .select(COMPANY, NAME, activity_division().alias("division"))
        .distinct()
        .withColumn("held_out", is_held_out())
    )


def fit(examples: DataFrame) -> DataFrame:
    """Fit the ``(word, vote, weight)`` model on the training examples that have a division."""
    count = F.col("count")
    # Smooth with one pseudo-count so that a token seen only once does not get full confidence.
    confidence = F.max(count) / (F.sum(count) + 1)
    return (
        examples.filter("division IS NOT NULL AND NOT held_out")
        .select("division", F.explode(F.array_append(_words(), ANY_NAME)).alias("word"))
        .groupBy("word", "division")
        .count()
        .groupBy("word")
        .agg(
            F.min_by("division", F.struct(-count, "division")).alias("vote"),
            (-F.log1p(-confidence)).cast("decimal(9, 6)").alias("weight"),
        )
    )


def predict(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` with a ``predicted_division`` for each trade name.

    Weights are decimals, so sums are order-independent and equal names get the same prediction.
    The ``ANY_NAME`` vote is added as a literal because it would be a hot key in the join.
    """
    vote, weight = model.filter(F.col("word") == ANY_NAME).drop("word").first() or (
        None,
        None,
    )
    default_votes = rows.withColumns({"vote": F.lit(vote), "weight": F.lit(weight)})
    vote_order = F.when(F.col("vote").isNotNull(), F.struct(-F.col("weight"), "vote"))
    return (
        rows.withColumn("word", F.explode(_words()))
        .join(model, "word")
        .unionByName(default_votes, allowMissingColumns=True)
        .groupBy(*rows.columns, "vote")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*rows.columns)
        .agg(F.min_by("vote", vote_order).alias("predicted_division"))
    )


def train(lake: Lake, silver: DataFrame) -> DataFrame:
    """Train and save ``models/trade_names``, report its accuracy and return its predictions."""
    examples = materialize(build_examples(silver))
    model_table = lake.table("models", "trade_names")
    predictions_table = lake.table("models", "trade_name_predictions")
    is_correct = F.when(
        F.col("held_out"), F.col("division") == F.col("predicted_division")
    )
    metrics = {"n_rows": F.count(is_correct), "accuracy": F.avg(is_correct.cast("int"))}
    commit = predictions_table.overwrite(
        predict(model_table.read(model_table.overwrite(fit(examples))), examples),
        measure=metrics,
    )
    report_quality(lake, "trade_names", {name: commit.facts[name] for name in metrics})
    return predictions_table.read(commit)


def activity_from_trade_name(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the trade name classifier to suggest a division where the activity code is unusable."""
    return train(Lake.open(spark, lake_dir), Dataset(spark, data_dir).silver())


def _words() -> Column:
    return F.array_distinct(F.regexp_extract_all(NAME, F.lit(r"[\p{L}\p{N}]+"), 0))
