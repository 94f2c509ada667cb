"""Logistic regression model for the closure risk of active establishments.

The model is stored as a table with one weight per feature, such as ``age=3`` or ``state=SP``. All
features have bounded cardinality, so there are fewer than a thousand regardless of data volume.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.columns import SNAPSHOT
from registry_lake.dataset import Dataset
from registry_lake.functions.establishment import (
    activity_division,
    has_email,
    is_active,
    is_head_office,
    state_code,
)
from registry_lake.lake import Lake
from registry_lake.models.holdout import is_held_out, report_quality
from registry_lake.operators.timeline import deduplicate_snapshots
from registry_lake.registry import CLOSED, ESTABLISHMENTS, STATUS, SUSPENDED, UNFIT
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.scratch import materialize

LAPSED_STATUSES = (CLOSED, UNFIT, SUSPENDED)

# Age is measured in whole years and capped at this value.
MAX_AGE = 10

INTERCEPT = "intercept"


def build_features() -> Column:
    """Build the array of ``name=value`` features for a silver row, using ``?`` for nulls."""
    age = F.floor(F.datediff(SNAPSHOT, "data_inicio_atividade") / 365)
    features = {
        "head_office": is_head_office(),
        "age": F.when(age >= 0, F.least(age, F.lit(MAX_AGE))),
        "division": activity_division(),
        "state": state_code(),
        "has_email": has_email().eqNullSafe(True),
        "has_phone": (F.col("telefone_1") != "").eqNullSafe(True),
        "has_trade_name": (F.col("nome_fantasia") != "").eqNullSafe(True),
    }
    return F.array(
        *(
            F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit("?")))
            for name, value in features.items()
        )
    )


def label_outcomes(silver: DataFrame, start_date: date | None) -> DataFrame:
    """Return the features (``traits``) and ``lapsed`` label of keys active on ``start_date``."""
    key = ESTABLISHMENTS.key
    active_at_start = (F.col(SNAPSHOT) == start_date) & is_active()
    lapsed_later = (F.col(SNAPSHOT) > start_date) & F.col(STATUS).isin(*LAPSED_STATUSES)
    return (
        deduplicate_snapshots(
            silver.withColumn("traits", F.when(active_at_start, build_features())), key
        )
        .filter(active_at_start | lapsed_later)
        .groupBy(*key)
        .agg(F.max("traits").alias("traits"), F.bool_or(lapsed_later).alias("lapsed"))
        .filter("traits IS NOT NULL")
        .select(*key, is_held_out().alias("held_out"), "lapsed", "traits")
    )


def fit(outcomes: DataFrame) -> dict[str, float]:
    """Fit the model and return its weights, or an empty dict if there are no training rows.

    Rows with the same features and label are first aggregated into one weighted row, so the cost
    of each optimiser iteration does not depend on the number of establishments.
    """
    weighted_rows = materialize(
        outcomes.filter("NOT held_out")
        .groupBy("traits", F.col("lapsed").cast("double").alias("label"))
        .count()
    )
    vocab = sorted(
        row[0] for row in weighted_rows.select(F.explode("traits")).distinct().collect()
    )
    if not vocab:
        return {}
    encoder = CountVectorizerModel.from_vocabulary(
        vocab, inputCol="traits", outputCol="features"
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.005, tol=1e-5
    )
    model = estimator.fit(encoder.transform(weighted_rows))
    return {
        INTERCEPT: model.intercept,
        **dict(zip(vocab, model.coefficients.toArray().tolist())),
    }


def score(weights: Mapping[str, float], rows: DataFrame) -> DataFrame:
    """Add the predicted closure ``risk`` to silver rows or rows with a ``traits`` column."""
    entries = ", ".join(
        f"'{feature}', double('{weight}')" for feature, weight in weights.items()
    )
    weight_map = F.expr(f"map({entries})").cast("map<string, double>")
    log_odds = F.aggregate(
        F.col("traits") if "traits" in rows.columns else build_features(),
        F.lit(weights.get(INTERCEPT, 0.0)),
        lambda acc, feature: acc
        + F.coalesce(F.try_element_at(weight_map, feature), F.lit(0.0)),
    )
    return rows.withColumn("risk", 1 / (1 + F.exp(-log_odds)))


def evaluate(scored: DataFrame) -> dict[str, float | None]:
    """Compute the row count, lapse rate, mean risk and ROC AUC on the holdout set."""
    holdout = scored.filter("held_out").selectExpr("risk", "double(lapsed) AS label")
    n_rows, lapse_rate, mean_risk = holdout.agg(
        F.count("*"), F.avg("label"), F.avg("risk")
    ).first()
    has_both_classes = n_rows and 0 < lapse_rate < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        "n_rows": n_rows,
        "lapsed_share": lapse_rate,
        "mean_risk": mean_risk,
        "area_under_roc": evaluator.evaluate(holdout) if has_both_classes else None,
    }


def train(lake: Lake, silver: DataFrame, start_date: date | None) -> DataFrame:
    """Train and save ``models/closure_risk``, report its metrics and return the scored rows."""
    outcomes = materialize(label_outcomes(silver, start_date))
    weights = fit(outcomes)
    lake.table("models", "closure_risk").overwrite(
        create_literal_df(
            lake.spark, weights.items(), "trait string, weight double"
        ).coalesce(1)
    )
    scored = score(weights, outcomes).drop("traits")
    report_quality(lake, "closure_risk", evaluate(scored))
    return scored


def load_weights(lake: Lake) -> dict[str, float]:
    """Load the most recently trained weights from the lake, for scoring later snapshots."""
    return dict(lake.table("models", "closure_risk").read().collect())


def closure_risk(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train the closure risk model and score each establishment active in the first snapshot."""
    dataset = Dataset(spark, data_dir)
    return train(
        Lake.open(spark, lake_dir),
        dataset.silver(),
        min(dataset.snapshots(), default=None),
    )
