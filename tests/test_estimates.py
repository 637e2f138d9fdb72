"""Check that approximate, randomized and fitted results are within tolerance of exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from cohortrisk.models import clusters
from cohortrisk.models.clusters import MEASURES, cluster_exams
from cohortrisk.models.odds import ADJUSTED_FEATURES, odds_ratios
from cohortrisk.operators.bootstrap import metric_intervals
from cohortrisk.operators.cleaning import clean, with_bands
from cohortrisk.plans import epidemiology, evaluation
from cohortrisk.plans.inputs import (
    load_cleaned_exams,
    load_exam_examples,
    load_scored_examples,
)
from cohortrisk.schemas import FEATURES
from tests.brute_force import forest_score, logistic_coefficients, roc_auc
from tests.made_up import INT_MAX, make_exam, forest_trees, table

SCORED_SCHEMA = "probability double, cardio int"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exams_pdf = (
        with_bands(load_cleaned_exams(spark, data_dir))
        .fillna({"gender": -99})
        .toPandas()
    )
    groups = dict(list(exams_pdf.groupby(["gender", "age_group"])))
    result = epidemiology.approx_measurement_percentiles(spark, data_dir).fillna(
        {"gender": -99}
    )
    rows = result.collect()
    assert len(rows) == len(groups) * 4 * 5
    for row in rows:
        values = groups[row.gender, row.age_group][row.measure]
        quantile = row.percentile_no / 100
        assert row.exam_count == len(values) and (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (quantile + 0.005) * len(values) + 1
        assert (values <= row.estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_distinct_patient_counts_are_within_five_percent(spark, data_dir):
    exact = (
        with_bands(load_cleaned_exams(spark, data_dir))
        .dropna(subset=["patient_id", "examined_at"])
        .cube(F.expr("trunc(date(examined_at), 'month')"), "bp_category")
        .agg(
            F.count("*"),
            F.count_distinct("patient_id"),
            F.expr("count(DISTINCT patient_id) FILTER (WHERE cardio = 1)"),
        )
    )
    exact = {row[:2]: row[2:] for row in exact.collect()}
    rows = epidemiology.approx_distinct_patients(spark, data_dir).collect()
    assert {row[:3] for row in rows} == {
        (*key, counts[0]) for key, counts in exact.items()
    }
    for row in rows:
        for estimate, expected in zip(row[3:], exact[row[:2]][1:]):
            assert abs(estimate - expected) <= (
                max(3, 0.05 * expected) if expected else 0
            )


def test_approx_auc_is_close_to_exact_auc(spark, data_dir):
    exact = {
        row[0]: row
        for row in evaluation.stored_forest_metrics(spark, data_dir).collect()
    }
    rows = evaluation.approx_forest_auc(spark, data_dir).collect()
    assert sorted(row.model_name for row in rows) == sorted(exact)
    for model_name, positive_count, negative_count, auc_pct in rows:
        expected = exact[model_name]
        assert positive_count == expected.true_pos + expected.false_neg
        assert negative_count == expected.true_neg + expected.false_pos
        assert auc_pct == pytest.approx(expected.auc_pct, abs=0.1)


def test_bootstrap_intervals_match_row_resampling(spark, small_dir):
    scored_df = load_scored_examples(spark, small_dir).select("probability", "cardio")
    scores, labels = scored_df.toPandas().to_numpy().T
    metrics = {
        "accuracy_pct": lambda indices: 100
        * np.mean((scores[indices] > 0.5) == labels[indices]),
        "auc_pct": lambda indices: 100 * roc_auc(scores[indices], labels[indices]),
    }
    resample_indices = np.random.default_rng(0).integers(
        len(scores), size=(2_000, len(scores))
    )
    rows = evaluation.bootstrap_metric_intervals(spark, small_dir).collect()
    assert [row.metric for row in rows] == list(metrics)
    for name, estimate, *interval in rows:
        low, high = np.percentile([*map(metrics[name], resample_indices)], [2.5, 97.5])
        assert estimate == pytest.approx(metrics[name](slice(None)))
        assert interval == pytest.approx([low, high], abs=(high - low) / 4)
    assert metric_intervals(scored_df.repartition(5)).collect() == rows
    assert metric_intervals(scored_df, seed=1).collect() != rows


def test_permutation_importances_match_brute_force(spark, awkward_dir):
    trees = [
        tree["nodes"] for tree in forest_trees() if tree["model_name"] == "current"
    ]
    examples_pdf = (
        load_exam_examples(spark, awkward_dir).select(*FEATURES, "cardio").toPandas()
    )
    rng = np.random.default_rng(0)

    def accuracy(pdf: pd.DataFrame) -> float:
        scores = np.array(
            [forest_score(trees, record) for record in pdf.to_dict("records")]
        )
        return 100 * np.mean((scores > 0.5) == pdf.cardio)

    rows = evaluation.permutation_importances(spark, awkward_dir).collect()
    assert [row.feature for row in rows] == list(FEATURES)
    for name, count, baseline_accuracy, permuted_accuracy, accuracy_drop in rows:
        permutations = [rng.permutation(examples_pdf[name]) for _ in range(5)]
        accuracies = [
            accuracy(examples_pdf.assign(**{name: values})) for values in permutations
        ]
        assert (count, baseline_accuracy) == (
            len(examples_pdf),
            pytest.approx(accuracy(examples_pdf)),
        )
        assert permuted_accuracy == pytest.approx(
            np.mean(accuracies), abs=100 / math.sqrt(count)
        )
        assert accuracy_drop == baseline_accuracy - permuted_accuracy
        assert accuracy_drop == 0 or name not in ("gender", "height", "gluc", "alco")


def test_odds_ratios_match_reference_logistic_regression(spark, data_dir):
    examples_pdf = load_exam_examples(spark, data_dir).toPandas()
    varying_features = [
        name for name in ADJUSTED_FEATURES if examples_pdf[name].nunique() > 1
    ]
    coefs = logistic_coefficients(
        examples_pdf[varying_features].to_numpy(float), examples_pdf.cardio.to_numpy()
    )
    rows = epidemiology.adjusted_odds_ratios(spark, data_dir).collect()
    assert [row.feature for row in rows] == list(ADJUSTED_FEATURES)
    ratios = {row.feature: row.odds_ratio for row in rows if row.odds_ratio is not None}
    assert ratios == pytest.approx(dict(zip(varying_features, np.exp(coefs))), rel=1e-8)
    assert {row.exam_count for row in rows} == {len(examples_pdf)}
    assert 0 < rows[0].iterations < 10


@pytest.mark.parametrize(
    ("copies", "changes"),
    [
        (3_000_000, {"ap_hi": 150, "cardio": 1}),
        (1, {"age": INT_MAX, "cardio": 1}),
        (1, {"age": INT_MAX, "cardio": 0}),
        (1, {"cholesterol": INT_MAX, "cardio": 1}),
    ],
)
def test_odds_ratios_converge_with_many_duplicates_or_outliers(
    spark, small_dir, copies, changes
):
    columns = [*ADJUSTED_FEATURES, "cardio"]
    base_df = load_exam_examples(spark, small_dir).select(columns)
    extra_df = clean(table(spark, "exams", [make_exam(1, **changes)])).select(columns)
    replicated_df = extra_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    ).drop("copy")
    records = base_df.union(extra_df).toPandas().to_numpy(float)
    weights = np.append(np.ones(len(records) - 1), copies)
    coefs = logistic_coefficients(records[:, :-1], records[:, -1], weights)
    rows = odds_ratios(base_df.union(replicated_df)).collect()
    assert rows[0].converged
    assert [row.odds_ratio for row in rows] == pytest.approx(np.exp(coefs), rel=1e-6)


def test_odds_ratios_report_non_convergence(spark, small_dir, caplog):
    assert (
        not odds_ratios(load_exam_examples(spark, small_dir), max_iterations=1)
        .first()
        .converged
    )
    assert "did not converge" in caplog.text


@pytest.mark.parametrize("cardio", [lambda id: 0, lambda id: int(id >= 10)])
def test_odds_ratios_handle_single_class_and_perfect_separation(spark, cardio):
    records = [
        make_exam(id, ap_hi=110 + id, ap_lo=60 + id, cardio=cardio(id))
        for id in range(20)
    ]
    assert odds_ratios(clean(table(spark, "exams", records))).count() == len(
        ADJUSTED_FEATURES
    )


def test_clusters_converge_and_are_numbered_by_systolic_pressure(spark, data_dir):
    exams_pdf = (
        load_cleaned_exams(spark, data_dir).dropna(subset="age_years").toPandas()
    )
    exams_pdf = exams_pdf.drop_duplicates("id").set_index("id")
    result = epidemiology.patient_clusters(spark, data_dir).toPandas().set_index("id")
    assert sorted(result.index) == sorted(exams_pdf.index)
    result = result.loc[exams_pdf.index]
    points = exams_pdf[list(MEASURES)].astype(float)
    points = (points - points.mean()) / points.std()
    centroids = points.groupby(result.cluster_no).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.ap_hi.is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(points)), result.cluster_no - 1]
    assert np.allclose(assigned_distances, result.centre_distance)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    risks = (exams_pdf.cardio == 1).groupby(result.cluster_no).transform("mean") * 100
    assert np.allclose(risks, result.cluster_risk_pct)


def test_clusters_converge_with_nondeterministic_shuffle_order(spark, monkeypatch):
    original_count = GroupedData.count
    random_key = F.expr("java_method('java.lang.Math', 'random')")
    monkeypatch.setattr(
        GroupedData,
        "count",
        lambda grouped: original_count(grouped).sortWithinPartitions(random_key),
    )
    monkeypatch.setattr(clusters, "EFFORTS", [{"tol": 1e-6, "maxIter": 60}])
    measures = [F.exp(F.randn(seed)).alias(name) for seed, name in enumerate(MEASURES)]
    df = spark.range(0, 2_000, 1, 2).select("id", F.lit(0).alias("cardio"), *measures)
    result = cluster_exams(df).toPandas()
    assert len(result) == 2_000 and set(result.cluster_no) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_outliers_among_duplicate_points_get_separate_clusters(spark, distinct):
    outliers = [{"age": 10**9}, {"ap_hi": 116}, {"age": 20_400}, {"age": 40_000}][
        : distinct - 1
    ]
    records = [make_exam(id) for id in range(500)] + [
        make_exam(-n, **overrides) for n, overrides in enumerate(outliers, 1)
    ]
    result = cluster_exams(clean(table(spark, "exams", records))).toPandas()
    assert sorted(set(result.cluster_no)) == list(range(1, distinct + 1))
    assert np.allclose(result.centre_distance, 0)


@pytest.mark.parametrize(
    ("query", "rows", "values"),
    [
        (epidemiology.approx_measurement_percentiles, 0, None),
        (epidemiology.approx_distinct_patients, 1, (None, 0, 0, 0)),
        (epidemiology.patient_clusters, 0, None),
        (epidemiology.adjusted_odds_ratios, 10, (None, 0, 1)),
        (evaluation.approx_forest_auc, 3, (0, 0, None)),
        (evaluation.bootstrap_metric_intervals, 2, (None, None, None)),
        (evaluation.permutation_importances, 12, (0, None, None, None)),
    ],
)
def test_queries_handle_empty_input(spark, empty_dir, query, rows, values):
    assert [row[1:] for row in query(spark, empty_dir).collect()] == [values] * rows


def test_clustering_raises_on_non_convergence(spark, small_dir, monkeypatch):
    monkeypatch.setattr(clusters, "EFFORTS", [{"initMode": "random", "maxIter": 1}])
    with pytest.raises(ValueError, match="didn't settle"):
        epidemiology.patient_clusters(spark, small_dir)
