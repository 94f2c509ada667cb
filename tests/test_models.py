"""Tests for model outputs, holdout evaluation and prevention of data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from registry_lake import ESTABLISHMENTS, Dataset
from registry_lake.models import city_clusters, closures, trade_names, updates
from registry_lake.sources.literals import create_literal_df
from registry_lake.sources.scratch import materialize
from tests import samples
from tests.compare import (
    assert_same_rows,
    query_expected,
    to_records,
    parametrize_jobs,
    to_sorted_tuples,
)

SCALES = ["sf0.1", "awkward", "empty"]


@parametrize_jobs("closure_risk", on=SCALES)
def test_closure_risk_scores_every_active_establishment(tables, result, folder):
    assert_same_rows(
        result.drop_columns("risk"), query_expected("closure_outcomes", folder(tables))
    )
    assert all(0 <= risk <= 1 for risk in result["risk"].to_pylist())


@parametrize_jobs("closure_risk", on=["sf0.1"])
def test_closure_risk_holdout_auc_and_calibration(result):
    held_out = result.to_pandas().query("held_out")
    n_positive = held_out.lapsed.sum()
    n_negative = (~held_out.lapsed).sum()
    u_statistic = (
        held_out.risk.rank()[held_out.lapsed].sum() - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.70
    assert held_out.risk.mean() == pytest.approx(held_out.lapsed.mean(), rel=0.25)


def test_saved_risk_model_ignores_holdout_labels_and_scores_later_rows(
    spark, lake, folder
):
    silver = Dataset(spark, folder("awkward")).silver()
    closures.train(lake, silver, samples.DAYS[0])
    weights = closures.load_weights(lake)
    outcomes = closures.label_outcomes(silver, samples.DAYS[0])
    flipped_df = outcomes.withColumn("lapsed", F.col("lapsed") != F.col("held_out"))
    assert closures.fit(flipped_df) == pytest.approx(weights, abs=1e-6)
    assert (
        closures.score(weights, silver).where("risk BETWEEN 0 AND 1").count()
        == silver.count()
    )
    assert "area_under_roc" in dict(
        to_sorted_tuples(lake.table("models", "closure_risk_quality").read())
    )


@pytest.mark.parametrize("later_status", ["02", "08"])
def test_closure_risk_with_single_class_labels(spark, tmp_path, later_status):
    rows = [
        samples.with_delivery_metadata(
            samples.make_establishment(root, situacao_cadastral=status), day
        )
        for root in "0345"
        for day, status in zip(samples.DAYS, ["02", later_status])
    ]
    scored_df = closures.closure_risk(
        spark, samples.write_tables(tmp_path, establishments=rows)
    )
    assert [round(risk) for (risk,) in to_sorted_tuples(scored_df, "risk")] == [
        later_status == "08"
    ] * 4


@parametrize_jobs("activity_from_trade_name", on=SCALES)
def test_predicted_division_is_consistent_per_name_and_seen_in_training(
    tables, result, folder
):
    examples = query_expected("trade_name_examples", folder(tables))
    assert_same_rows(result.drop_columns("predicted_division"), examples)
    training_labels = {
        row["division"] for row in to_records(examples) if not row["held_out"]
    } - {None}
    predictions = {
        (row["nome_fantasia"], row["predicted_division"]) for row in to_records(result)
    }
    assert len(predictions) == len(dict(predictions))
    assert set(dict(predictions).values()) <= training_labels


@parametrize_jobs("activity_from_trade_name", on=["sf0.1"])
def test_trade_name_model_holdout_accuracy(result):
    held_out = result.to_pandas().query("held_out").dropna()
    assert (held_out.division == held_out.predicted_division).mean() >= 0.55


def test_trade_name_model_ignores_holdout_labels(spark, folder):
    examples = materialize(
        trade_names.build_examples(Dataset(spark, folder("awkward")).silver())
    )
    mislabeled_df = examples.withColumn(
        "division", F.expr("IF(held_out, '99', division)")
    )
    assert_same_rows(trade_names.fit(mislabeled_df), trade_names.fit(examples))


@parametrize_jobs("city_activity_clusters", "unusual_changes", on=["empty"])
def test_empty_input_returns_no_rows(result):
    assert len(result) == 0


def test_few_distinct_profiles_get_one_cluster_each(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 0.0])]
    profiles = create_literal_df(spark, rows, "city int, profile array<double>")
    assert to_sorted_tuples(city_clusters.cluster_profiles(profiles)) == [
        (1, 1, 0),
        (2, 0, 0),
        (3, 1, 0),
    ]


def test_rare_field_combination_outranks_larger_common_combination(spark, tmp_path):
    address_change = {"logradouro": "b", "numero": "2", "cep": "3", "bairro": "d"}
    changes = (
        [address_change] * 20
        + [{"situacao_cadastral": "08"}] * 9
        + [{"numero": "2", "fax": "1"}]
    )
    rows = [
        samples.with_delivery_metadata(
            samples.make_establishment(str(root), **values), day
        )
        for root, change in enumerate(changes)
        for day, values in zip(samples.DAYS, [{}, change, change])
    ]
    ranked_df = updates.unusual_changes(
        spark, samples.write_tables(tmp_path, establishments=rows)
    )
    assert sorted(
        to_sorted_tuples(ranked_df.groupBy("unusual_rank", "changed_fields").count())
    ) == [
        (1, "numero,fax", 1),
        (2, "situacao_cadastral", 9),
        (11, "logradouro,numero,bairro,cep", 20),
    ]


@parametrize_jobs("unusual_changes", on=["sf0.01", "awkward"])
def test_every_update_is_ranked(tables, result, folder):
    key_columns = [*ESTABLISHMENTS.key, "snapshot_date"]
    changes = query_expected("field_changes", folder(tables)).group_by(key_columns)
    expected = changes.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "n_fields"}
    )
    assert_same_rows(result.select([*key_columns, "n_fields"]), expected)
