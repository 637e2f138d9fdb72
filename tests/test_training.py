"""Evaluate trained models on held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortrisk.jobs.serving import load_serving_model
from cohortrisk.models.selection import cross_validate_forest
from cohortrisk.plans import training
from cohortrisk.plans.inputs import (
    load_diagnosed_requests,
    load_distinct_requests,
    load_exam_examples,
)
from cohortrisk.plans.requests import assess_requests
from cohortrisk.runtime import settings
from cohortrisk.schemas import FEATURES
from tests.brute_force import roc_auc
from tests.made_up import table


@pytest.fixture(scope="module")
def examples(spark, learnable_dir):
    return (
        load_exam_examples(spark, learnable_dir)
        .select("id", *FEATURES, "cardio")
        .toPandas()
    )


@pytest.fixture(scope="module")
def diagnosed(spark, learnable_dir):
    return (
        load_diagnosed_requests(spark, learnable_dir).toPandas().set_index("request_id")
    )


def get_systolic_pressures(ids, examples):
    return examples.drop_duplicates("id").set_index("id").ap_hi[ids]


@pytest.mark.parametrize("tables", ["learnable_dir", "medium_dir"])
def test_forest_outperforms_systolic_pressure_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    examples = load_exam_examples(spark, data_dir).toPandas()
    result = training.train_risk_forest(spark, data_dir).toPandas()
    assert sorted(zip(result.id, result.cardio)) == sorted(
        zip(examples.id, examples.cardio)
    )
    assert (result.prediction == (result.probability > 0.5)).all()
    held_out = result[result.split == "test"]
    assert len(held_out) / len(result) == pytest.approx(
        0.2, abs=2 / math.sqrt(len(result))
    )
    auc = roc_auc(held_out.probability, held_out.cardio)
    assert np.allclose(
        result.accuracy_pct, 100 * np.mean(held_out.prediction == held_out.cardio)
    )
    assert np.allclose(result.auc_pct, 100 * auc)
    assert auc > roc_auc(get_systolic_pressures(held_out.id, examples), held_out.cardio)


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no complete, labelled records"):
        training.train_risk_forest(spark, empty_dir)


def test_importances_rank_strongest_feature_high_and_constant_last(
    spark, learnable_dir, examples
):
    importances_df = training.trained_forest_importances(spark, learnable_dir)
    rows = importances_df.orderBy("importance_rank").collect()
    assert [row.importance_rank for row in rows] == list(range(1, 13))
    assert all(FEATURES[row.feature_no - 1] == row.feature for row in rows)
    importances = [row.importance_pct for row in rows]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(100)
    assert (rows[-1].feature, rows[-1].importance_pct) == ("alco", 0)
    strongest_feature = (
        examples[list(FEATURES)].drop(columns="alco").corrwith(examples.cardio).idxmax()
    )
    assert strongest_feature in [row.feature for row in rows[:3]]


def test_reloaded_model_matches_fitted_model(spark, learnable_dir, diagnosed):
    result = (
        training.train_save_and_serve(spark, learnable_dir)
        .toPandas()
        .set_index("request_id")
    )
    assessments_df = assess_requests(spark, learnable_dir).where("valid")
    advice = dict(assessments_df["request_id", "advice"].collect())
    assert sorted(result.index) == sorted(advice)
    assert np.allclose(
        result.probability_pct, result.before_save_pct, rtol=0, atol=1e-9
    )
    for request_id, row in result.iterrows():
        assert list(row.rule_advice) == [
            code for code in advice[request_id] if code != "all_clear"
        ]
        assert row.all_clear == (len(row.rule_advice) == 0 and row.probability_pct < 50)
        assert row.verdict == ("at_risk" if row.probability_pct > 50 else "safe")
    auc = roc_auc(result.probability_pct[diagnosed.index], diagnosed.cardio)
    assert auc > roc_auc(diagnosed.ap_hi, diagnosed.cardio)


def test_deployment_preserves_request_scores(spark, awkward_dir):
    result = training.deploy_trained_forest(spark, awkward_dir).toPandas()
    assert len(result) == load_distinct_requests(spark, awkward_dir).count()
    assert np.allclose(result.trained_pct, result.deployed_pct, rtol=0, atol=1e-9)


def test_cross_validation_has_no_leakage_between_folds(spark, small_dir):
    random_labels_df = load_exam_examples(spark, small_dir).withColumn(
        "cardio", F.expr("pmod(hash(id), 2)")
    )
    trials = cross_validate_forest(
        random_labels_df, tree_counts=[20], depths=[10]
    ).trials
    assert trials.first().mean_auc == pytest.approx(0.5, abs=0.06)


def test_all_classifiers_are_evaluated_on_same_split(spark, learnable_dir, examples):
    result = training.compare_classifiers(spark, learnable_dir).toPandas()
    split_by_id = dict(
        training.train_test_split(spark, learnable_dir)["id", "split"].collect()
    )
    assert set(result.model_name) == {"forest", "logistic", "boosted"}
    assert (
        result.split == result.id.map(split_by_id)
    ).all() and result.probability.between(0, 1).all()
    for _, model_predictions in result.groupby("model_name"):
        assert sorted(model_predictions.id) == sorted(set(examples.id))
        held_out = model_predictions[model_predictions.split == "test"]
        auc = roc_auc(held_out.probability, held_out.cardio)
        assert np.allclose(model_predictions.test_auc_pct, 100 * auc)
        assert auc > roc_auc(
            get_systolic_pressures(held_out.id, examples), held_out.cardio
        )
