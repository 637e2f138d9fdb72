"""Queries that apply, evaluate and explain the stored forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.advice import predicted_class
from cohortrisk.models.stored_forest import load_forests
from cohortrisk.operators import calibration, evaluation, explanation
from cohortrisk.operators.bootstrap import metric_intervals
from cohortrisk.operators.metrics import threshold_sweep
from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.inputs import (
    load_cleaned_exams,
    load_diagnosed_requests,
    load_distinct_requests,
    load_exam_examples,
    load_scored_examples,
    load_served_forest,
)
from cohortrisk.schemas import LABEL
from cohortrisk.sources.tables import load_table


def score_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's class votes, probability and prediction for each cleaned exam."""
    forest = load_served_forest(spark, data_dir)
    probability = F.col("probability")
    return forest.score(load_cleaned_exams(spark, data_dir)).select(
        "id",
        LABEL,
        ((1 - probability) * forest.tree_count).alias("votes_healthy"),
        (probability * forest.tree_count).alias("votes_sick"),
        probability,
        predicted_class().alias("prediction"),
    )


def stored_forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's confusion matrix, accuracy and exact ROC AUC."""
    forests = load_forests(load_table(spark, data_dir, "forest_trees"))
    return evaluation.model_metrics(forests, load_exam_examples(spark, data_dir))


def approx_forest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored model's ROC AUC from a curve downsampled to about 1,000 points."""
    forests = load_forests(load_table(spark, data_dir, "forest_trees"))
    return evaluation.downsampled_model_auc(
        forests, load_exam_examples(spark, data_dir)
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% CIs for the served model's accuracy and ROC AUC from 200 resamples."""
    return metric_intervals(load_scored_examples(spark, data_dir))


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensitivity, specificity and precision at decision thresholds in 1% steps."""
    return threshold_sweep(load_scored_examples(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted probabilities shown to patients with observed disease rates."""
    return calibration.calibration_bins(load_scored_examples(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from score to disease rate using follow-up diagnoses."""
    scored = load_served_forest(spark, data_dir).score(
        load_diagnosed_requests(spark, data_dir)
    )
    return calibration.isotonic_calibration(scored)


def subgroup_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's metrics for each gender, age band and clinic."""
    return evaluation.subgroup_metrics(load_scored_examples(spark, data_dir))


def model_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prediction changes between the previous and current models by pressure stage."""
    forests = load_forests(
        load_table(spark, data_dir, "forest_trees"), "previous", "current"
    )
    requests = load_distinct_requests(spark, data_dir)
    return evaluation.verdict_changes(forests["previous"], forests["current"], requests)


def monthly_outcome_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's monthly accuracy and ROC AUC against follow-up diagnoses."""
    requests = load_distinct_requests(spark, data_dir)
    outcomes = load_table(spark, data_dir, "request_outcomes")
    return evaluation.monthly_metrics(
        load_served_forest(spark, data_dir), requests, outcomes
    )


def stored_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's features by impurity-based importance."""
    return explanation.impurity_importances(load_table(spark, data_dir, "forest_trees"))


def permutation_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the served model's accuracy when each feature is permuted."""
    examples = load_exam_examples(spark, data_dir)
    return explanation.accuracy_when_shuffled(
        load_served_forest(spark, data_dir), examples
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's partial dependence on systolic pressure, age and cholesterol."""
    return explanation.mean_response(
        load_served_forest(spark, data_dir), load_exam_examples(spark, data_dir)
    )


SCORED_EXAMPLES = sql.with_forest_scores(sql.EXAMPLES)
SCORED_DIAGNOSES = sql.with_forest_scores(
    f"{sql.DISTINCT_REQUESTS} JOIN {sql.DIAGNOSES} USING (request_id)"
)

SCORE_EXAMS_SQL = f"""
    SELECT id, cardio, trees * (1 - score) AS votes_healthy, trees * score AS votes_sick,
           score AS probability, (score > 0.5)::INT AS prediction
    FROM {sql.with_forest_scores(sql.CLEANED)}"""


def _confusion_matrix_sql(predicted_positive: str) -> str:
    return f"""count(*) FILTER ({predicted_positive} AND cardio = 1) AS true_pos,
        count(*) FILTER ({predicted_positive} AND cardio = 0) AS false_pos,
        count(*) FILTER (NOT {predicted_positive} AND cardio = 0) AS true_neg,
        count(*) FILTER (NOT {predicted_positive} AND cardio = 1) AS false_neg"""


STORED_FOREST_METRICS_SQL = f"""
    SELECT model_name, {_confusion_matrix_sql("score > 0.5")}, {sql.ACCURACY}, {sql.AUC}
    FROM (SELECT DISTINCT model_name FROM forest_trees)
    LEFT JOIN {sql.with_mean_rank(sql.with_forest_scores(sql.EXAMPLES, "true"), "model_name")}
    USING (model_name) GROUP BY ALL"""

DECISION_THRESHOLD_SWEEP_SQL = f"""
    SELECT threshold_pct::INT AS threshold_pct, {_confusion_matrix_sql("100 * score > threshold_pct")},
           true_pos / nullif(true_pos + false_neg, 0) AS sensitivity,
           true_neg / nullif(true_neg + false_pos, 0) AS specificity,
           true_pos / nullif(true_pos + false_pos, 0) AS positive_predictive_value
    FROM (SELECT unnest(range(101)) AS threshold_pct, *
          FROM (SELECT score, cardio FROM {SCORED_EXAMPLES} UNION ALL SELECT NULL, NULL))
    GROUP BY threshold_pct"""

SCORE_CALIBRATION_SQL = f"""
    SELECT least(floor(10 * score), 9)::INT AS score_bin, count(*) AS exam_count,
           count(*) FILTER (cardio = 1) AS sick_count, avg(score) AS mean_score,
           sick_count / exam_count AS observed_rate, avg((score - cardio) ** 2) AS brier_score
    FROM {SCORED_EXAMPLES} GROUP BY score_bin"""

# Max-min formula for isotonic regression: the fit at index i is the maximum over a <= i of the
# minimum over b >= i of the weighted mean on [a, b].
RECALIBRATE_SCORES_SQL = f"""
    SELECT score_pct, requests, sick_count,
           list_max([list_min([list_sum(sick[a:b]) / list_sum(sizes[a:b])
                               FOR b IN generate_series(place, len(sizes))])
                     FOR a IN generate_series(1, place)]) AS calibrated_rate
    FROM (SELECT floor(100 * score)::INT AS score_pct, count(*) AS requests,
                 count(*) FILTER (cardio = 1) AS sick_count, row_number() OVER whole AS place,
                 list(requests) OVER whole AS sizes, list(sick_count) OVER whole AS sick
          FROM {SCORED_DIAGNOSES} GROUP BY score_pct
          WINDOW whole AS (ORDER BY score_pct
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))"""

SUBGROUP_MEMBERS = f"""(
    SELECT score, cardio, unnest(['gender', 'clinic_id', 'age_group']) AS dimension,
           unnest([gender::VARCHAR, clinic_id::VARCHAR, age_group]) AS subgroup
    FROM {SCORED_EXAMPLES})"""

SUBGROUP_MODEL_METRICS_SQL = f"""
    SELECT dimension, subgroup, count(*) AS exam_count, {sql.ACCURACY},
           100 * avg((score > 0.5)::INT) FILTER (cardio = 1) AS sensitivity_pct, {sql.AUC}
    FROM {sql.with_mean_rank(SUBGROUP_MEMBERS, "dimension, subgroup")} GROUP BY ALL"""

MODEL_VERDICT_CHANGES_SQL = f"""
    SELECT bp_category, if(previous > 0.5, 'at_risk', 'safe') AS previous_verdict,
           if(current > 0.5, 'at_risk', 'safe') AS current_verdict, count(*) AS requests,
           100 * avg(previous) AS mean_previous_pct, 100 * avg(current) AS mean_current_pct,
           100 * max(abs(current - previous)) AS largest_shift_pct
    FROM (SELECT request_id, bp_category, max(score) FILTER (model_name = 'previous') AS previous,
                 max(score) FILTER (model_name = 'current') AS current
          FROM {sql.with_forest_scores(sql.DISTINCT_REQUESTS, "true")} GROUP BY ALL)
    GROUP BY ALL"""

MONTHLY_OUTCOME_MONITOR_SQL = f"""
    SELECT request_month, requests, count(cardio) AS diagnosed, {sql.ACCURACY}, {sql.AUC}
    FROM (SELECT request_month, count(*) AS requests FROM {sql.DISTINCT_REQUESTS} GROUP BY ALL)
    LEFT JOIN {sql.with_mean_rank(SCORED_DIAGNOSES, "request_month")} USING (request_month)
    GROUP BY ALL"""

STORED_FOREST_IMPORTANCES_SQL = f"""
    WITH weighted AS (SELECT *, 2 * healthy * sick / (healthy + sick) AS gini FROM {sql.NODES}),
    splits AS (
        SELECT p.model_name, p.tree_id, p.feature, p.gini - l.gini - r.gini AS gain,
               sum(gain) OVER (PARTITION BY p.tree_id) AS tree_gain
        FROM weighted AS p
        JOIN weighted AS l ON l.tree_id = p.tree_id AND l.node = p.left_child
        JOIN weighted AS r ON r.tree_id = p.tree_id AND r.node = p.right_child),
    shares AS (
        SELECT model_name, feature,
               gain / tree_gain / count(DISTINCT tree_id) OVER (PARTITION BY model_name) AS share
        FROM splits WHERE tree_gain > 1e-9)
    SELECT model_name, feature, coalesce(100 * sum(share), 0) AS importance_pct,
           row_number() OVER (PARTITION BY model_name ORDER BY round(importance_pct, 9) DESC,
                              list_position({sql.FEATURE_NAMES}, feature))::INT AS importance_rank
    FROM (SELECT DISTINCT model_name, unnest({sql.FEATURE_NAMES}) AS feature FROM forest_trees)
    LEFT JOIN shares USING (model_name, feature)
    GROUP BY model_name, feature"""

SET_VALUES = sql.union_all(
    f"""SELECT * REPLACE (set_value AS {feature})
        FROM (SELECT *, '{feature}' AS varied, unnest({values}) AS set_value FROM {sql.EXAMPLES})"""
    for feature, values in [
        ("ap_hi", [100, 120, 140, 160, 180]),
        ("age_years", [30, 40, 50, 60, 70]),
        ("cholesterol", [1, 2, 3]),
    ]
)

PARTIAL_DEPENDENCE_SQL = f"""
    SELECT varied AS feature, set_value, 100 * avg(score) AS mean_probability_pct,
           100 * avg((score > 0.5)::INT) AS at_risk_pct
    FROM (SELECT 'ap_hi' AS varied, unnest([100, 120, 140, 160, 180]) AS set_value
          UNION ALL SELECT 'age_years', unnest([30, 40, 50, 60, 70])
          UNION ALL SELECT 'cholesterol', unnest([1, 2, 3]))
    LEFT JOIN {sql.with_forest_scores(f"({SET_VALUES})")} USING (varied, set_value)
    GROUP BY ALL"""
