"""Queries that validate scoring requests, score them and explain the predictions."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.serving import RESPONSE_COLUMNS
from cohortrisk.operators import assessment, drift
from cohortrisk.operators.cleaning import is_complete
from cohortrisk.operators.explanation import feature_contributions
from cohortrisk.operators.requests import (
    FORM_DEFAULTS,
    feature_array,
    fill_defaults,
    get_valid_requests,
    validate,
)
from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.inputs import (
    load_cleaned_exams,
    load_distinct_requests,
    load_exam_examples,
    load_served_forest,
)
from cohortrisk.sources.tables import load_table


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each request's null fields with the form defaults and list the fields filled."""
    filled = fill_defaults(load_table(spark, data_dir, "score_requests"))
    return filled.select("request_id", *FORM_DEFAULTS, "filled_fields")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the form constraints and list its violations."""
    validated = validate(load_table(spark, data_dir, "score_requests"))
    return validated.select("request_id", "valid", "violations")


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 12-element feature vector for each valid request, in model input order."""
    valid_requests = get_valid_requests(load_table(spark, data_dir, "score_requests"))
    return valid_requests.select("request_id", feature_array().alias("features"))


def assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's probability, verdict and ordered advice for each request."""
    requests = load_table(spark, data_dir, "score_requests")
    return assessment.assess(load_served_forest(spark, data_dir), requests).select(
        *RESPONSE_COLUMNS
    )


def advice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per advice item, with its order and user-facing message."""
    model = load_served_forest(spark, data_dir)
    requests = load_distinct_requests(spark, data_dir)
    return assessment.advice_messages(assessment.with_advice(model, requests))


def verdict_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid request's verdict, probability and advice as a user-facing message."""
    return assessment.with_messages(_assess_requests(spark, data_dir)).select(
        "request_id",
        "verdict",
        "probability_text",
        "verdict_line",
        "advice_count",
        "message",
    )


def advice_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by verdict and advice combination, including at-risk ones with no advice."""
    return assessment.advice_demand(_assess_requests(spark, data_dir))


def what_if_advice_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each request once per advice item, assuming that advice is followed."""
    requests = load_distinct_requests(spark, data_dir)
    return assessment.advice_effects(load_served_forest(spark, data_dir), requests)


def explain_request_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's probability into a baseline and per-feature contributions."""
    requests = load_distinct_requests(spark, data_dir)
    return feature_contributions(
        load_served_forest(spark, data_dir), requests, "request_id"
    )


def requests_outside_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature values that pass validation but fall outside the training data's range."""
    valid_requests = get_valid_requests(load_table(spark, data_dir, "score_requests"))
    return drift.find_out_of_range_features(
        valid_requests, load_exam_examples(spark, data_dir)
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly request drift (PSI) from the exam baseline for each report dimension."""
    baseline = load_cleaned_exams(spark, data_dir).where(is_complete())
    return drift.psi_by_month(load_distinct_requests(spark, data_dir), baseline)


def _assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = load_served_forest(spark, data_dir).score(
        load_distinct_requests(spark, data_dir)
    )
    return assessment.with_answer(scored)


SCORED_REQUESTS = sql.with_forest_scores(sql.DISTINCT_REQUESTS)

FILL_REQUEST_DEFAULTS_SQL = """
    SELECT request_id, coalesce(r.age_years, 50) AS age_years, coalesce(r.gender, 1) AS gender,
           coalesce(r.height, 165) AS height, coalesce(r.weight, 65) AS weight,
           coalesce(r.ap_hi, 120) AS ap_hi, coalesce(r.ap_lo, 80) AS ap_lo,
           coalesce(r.cholesterol, 1) AS cholesterol, coalesce(r.gluc, 1) AS gluc,
           coalesce(r.smoke, false) AS smoke, coalesce(r.alco, false) AS alco,
           coalesce(r.active, true) AS active,
           list_where(
               ['age_years', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo', 'cholesterol', 'gluc',
                'smoke', 'alco', 'active'],
               [r.age_years IS NULL, r.gender IS NULL, r.height IS NULL, r.weight IS NULL,
                r.ap_hi IS NULL, r.ap_lo IS NULL, r.cholesterol IS NULL, r.gluc IS NULL,
                r.smoke IS NULL, r.alco IS NULL, r.active IS NULL]) AS filled_fields
    FROM score_requests AS r"""

VALIDATE_REQUESTS_SQL = f"""
    SELECT request_id, {sql.IS_VALID_REQUEST} IS TRUE AS valid, list_filter([
        if(age_years BETWEEN 1 AND 120, NULL, 'age_years'), if(gender IN (1, 2), NULL, 'gender'),
        if(height BETWEEN 50 AND 250, NULL, 'height'),
        if(weight BETWEEN 10 AND 200, NULL, 'weight'),
        if(ap_hi BETWEEN 50 AND 250, NULL, 'ap_hi'), if(ap_lo BETWEEN 30 AND 150, NULL, 'ap_lo'),
        if(cholesterol IN (1, 2, 3), NULL, 'cholesterol'), if(gluc IN (1, 2, 3), NULL, 'gluc'),
        if(smoke IS NULL, 'smoke', NULL), if(alco IS NULL, 'alco', NULL),
        if(active IS NULL, 'active', NULL)], lambda name: name IS NOT NULL) AS violations
    FROM score_requests"""

REQUEST_FEATURE_VECTORS_SQL = f"""
    SELECT request_id, [{sql.FEATURE_LIST}]::DOUBLE[] AS features FROM {sql.VALID_REQUESTS}"""

ASSESS_REQUESTS_SQL = f"""
    SELECT request_id, answers.request_id IS NOT NULL AS valid,
           probability_pct, prediction, verdict, advice
    FROM score_requests LEFT JOIN (
        SELECT request_id, 100 * score AS probability_pct, (score > 0.5)::INT AS prediction,
               {sql.VERDICT} AS verdict, {sql.ADVICE} AS advice
        FROM {SCORED_REQUESTS}) AS answers USING (request_id)"""

ADVICE_COMBINATIONS_SQL = f"""
    SELECT *, 100 * requests / sum(requests) OVER () AS share_pct
    FROM (SELECT {sql.VERDICT} AS verdict,
                 coalesce(nullif(array_to_string({sql.ADVICE}, '+'), ''), 'none') AS advice_set,
                 count(*) AS requests, count(DISTINCT patient_id) AS patients,
                 100 * avg(score) AS mean_probability_pct
          FROM {SCORED_REQUESTS} GROUP BY 1, 2)"""

FOLLOWED = f"""(
    SELECT * REPLACE ({sql.BMI} AS bmi)
    FROM (SELECT * REPLACE (
              if(code LIKE 'bp%', least(ap_hi, 120), ap_hi) AS ap_hi,
              if(code LIKE 'bp%', least(ap_lo, 80), ap_lo) AS ap_lo,
              if(code = 'weight', weight * 0.9::DOUBLE, weight) AS weight,
              if(code = 'blood_chemistry', 1, cholesterol) AS cholesterol,
              if(code = 'blood_chemistry', 1, gluc) AS gluc,
              if(code = 'smoking', 0, smoke) AS smoke, if(code = 'activity', 1, active) AS active)
          FROM (SELECT *, unnest({sql.RULE_ADVICE}) AS code FROM {sql.DISTINCT_REQUESTS})))"""

WHAT_IF_ADVICE_FOLLOWED_SQL = f"""
    SELECT request_id, code, 100 * sent.score AS probability_pct,
           100 * changed.score AS followed_pct
    FROM {sql.with_forest_scores(FOLLOWED)} AS changed JOIN {SCORED_REQUESTS} AS sent USING (request_id)"""

STEPS = sql.union_all(
    f"""SELECT case_no, tested, value - parent_value AS credit
        FROM step_{depth} LEFT JOIN tree_nodes USING (tree_id, node)"""
    for depth in range(1, sql.MAX_DEPTH + 1)
)

EXPLAIN_REQUEST_SCORES_SQL = f"""{sql.tree_traversal_cte(sql.DISTINCT_REQUESTS)}
    SELECT request_id, feature,
           100 * coalesce(credit, 0) / (SELECT count(*) FROM tree_nodes WHERE node = 0)
               AS contribution_pct,
           (SELECT 100 * avg(value) FROM tree_nodes WHERE node = 0) AS baseline_pct
    FROM (SELECT request_id, case_no, unnest({sql.FEATURE_NAMES}) AS feature FROM cases)
    LEFT JOIN (SELECT case_no, tested AS feature, sum(credit) AS credit FROM ({STEPS}) GROUP BY ALL)
    USING (case_no, feature)"""

FEATURE_VALUES = f"""unnest({sql.FEATURE_NAMES}) AS feature,
    unnest([{sql.FEATURE_LIST}]::DOUBLE[]) AS value"""

REQUESTS_OUTSIDE_TRAINING_RANGE_SQL = f"""
    SELECT request_id, feature, value AS request_value, training_min, training_max
    FROM (SELECT request_id, {FEATURE_VALUES} FROM {sql.DISTINCT_REQUESTS})
    JOIN (SELECT feature, min(value) AS training_min, max(value) AS training_max
          FROM (SELECT {FEATURE_VALUES} FROM {sql.EXAMPLES}) GROUP BY ALL) USING (feature)
    WHERE value NOT BETWEEN training_min AND training_max"""

REQUEST_FEATURE_DRIFT_SQL = f"""
    WITH observed AS (
        SELECT report, request_month, count(*) AS requests, histogram(category) AS counts
        FROM {sql.unpivot_categories(sql.DISTINCT_REQUESTS)} GROUP BY ALL),
    expected AS (
        SELECT report, count(*) AS exams, histogram(category) AS usual
        FROM {sql.unpivot_categories(sql.CLEANED)} WHERE {sql.HAS_ALL_FEATURES} GROUP BY ALL),
    shares AS (
        SELECT *, greatest(coalesce(counts[category], 0) / requests, 0.0001) AS p,
               greatest(coalesce(usual[category], 0) / exams, 0.0001) AS q
        FROM (SELECT *, unnest(list_distinct(list_concat(map_keys(counts), map_keys(usual))))
                        AS category
              FROM observed LEFT JOIN expected USING (report)))
    SELECT report, request_month, requests,
           sum((p - q) * ln(p / q)) FILTER (exams > 0) AS stability_index
    FROM shares GROUP BY ALL"""
