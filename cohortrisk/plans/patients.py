"""Longitudinal queries over each patient's exam history."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.operators.imputation import impute_features
from cohortrisk.operators.patients import (
    band_transitions,
    latest_categories,
    outreach_list,
    risk_changes,
)
from cohortrisk.operators.rates import count_by_category, with_rate
from cohortrisk.operators.requests import get_valid_requests
from cohortrisk.operators.survival import compute_survival_curves
from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.inputs import load_cleaned_exams, load_served_forest
from cohortrisk.sources.tables import load_table


def latest_exam_risk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine risk reports at patient level, using each patient's latest plausible exam."""
    return with_rate(
        count_by_category(latest_categories(load_cleaned_exams(spark, data_dir)))
    )


def pressure_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between blood pressure stages and the new disease cases in each."""
    return band_transitions(load_cleaned_exams(spark, data_dir))


def risk_change_since_last_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's risk score with that of the patient's latest exam as of submission."""
    requests = get_valid_requests(load_table(spark, data_dir, "score_requests"))
    return risk_changes(
        load_served_forest(spark, data_dir),
        requests,
        load_cleaned_exams(spark, data_dir),
    )


def clinic_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's ten undiagnosed patients with the highest predicted risk."""
    return outreach_list(
        load_served_forest(spark, data_dir), load_cleaned_exams(spark, data_dir)
    )


def impute_exam_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features in cleaned exams from patient history or cohort statistics."""
    return impute_features(load_cleaned_exams(spark, data_dir))


def disease_onset_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disease-free survival of initially healthy patients by blood pressure stage."""
    return compute_survival_curves(load_cleaned_exams(spark, data_dir))


LATEST_EXAM_RISK_REPORTS_SQL = sql.risk_reports_sql(sql.LATEST_EXAMS)

PRESSURE_BAND_TRANSITIONS_SQL = f"""
    SELECT from_band, bp_category AS to_band, count(*) AS transitions,
           count(DISTINCT patient_id) AS patients,
           count(*) FILTER (cardio_before = 0 AND cardio = 1) AS new_cases,
           avg(epoch_us(examined_at) - epoch_us(examined_before)) / 86400e6 AS mean_days
    FROM (SELECT *, lag(bp_category) OVER history AS from_band,
                 lag(cardio) OVER history AS cardio_before,
                 lag(examined_at) OVER history AS examined_before
          FROM {sql.HISTORIES}
          WINDOW history AS (PARTITION BY patient_id ORDER BY examined_at, id))
    WHERE from_band IS NOT NULL GROUP BY ALL"""

RISK_CHANGE_SINCE_LAST_EXAM_SQL = f"""
    SELECT request_id, 100 * r.score AS request_pct, e.id AS exam_id, 100 * e.score AS exam_pct,
           ((epoch_us(submitted_at) - epoch_us(examined_at)) // 86400000000)::INT AS days_since,
           r.ap_hi - e.ap_hi AS ap_hi_change
    FROM {sql.with_forest_scores(sql.DISTINCT_REQUESTS)} AS r
    ASOF LEFT JOIN (
        SELECT * FROM {sql.with_forest_scores(sql.HISTORIES)} WHERE score IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY patient_id, examined_at)) AS e
    ON r.patient_id = e.patient_id AND submitted_at >= examined_at"""

CLINIC_OUTREACH_LIST_SQL = f"""
    SELECT clinic_id,
           row_number() OVER (PARTITION BY clinic_id ORDER BY round(score, 9) DESC, patient_id)::INT
               AS call_order,
           patient_id, id AS exam_id, 100 * score AS probability_pct
    FROM {sql.with_forest_scores(sql.LATEST_EXAMS)}
    WHERE cardio = 0 AND score IS NOT NULL
    QUALIFY call_order <= 10"""

GAPPY_NAMES = [*sql.FACTOR_NAMES, "age_years"]


def _expand_template(template: str, columns: list[str] = GAPPY_NAMES) -> str:
    return ", ".join(template.replace("$", column) for column in columns)


MODE = "(SELECT $ FROM kept WHERE $ IS NOT NULL GROUP BY $ ORDER BY count(*) DESC, $ LIMIT 1)"
EARLIER = "if(traceable, last_value($ IGNORE NULLS) OVER history, NULL)"
IMPUTE_EXAM_FEATURES_SQL = f"""
    WITH kept AS (
        SELECT *, patient_id IS NOT NULL AND examined_at IS NOT NULL AS traceable
        FROM {sql.cleaned(sql.DISTINCT_EXAMS)}),
    sources AS (
        SELECT *, {_expand_template(f"{EARLIER} AS earlier_$")},
               {_expand_template(f"{MODE} AS typical_$", sql.FACTOR_NAMES)},
               (SELECT quantile_disc(age_years, 0.5) FROM kept) AS typical_age_years
        FROM kept
        WINDOW history AS (PARTITION BY patient_id, traceable ORDER BY examined_at, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT id, {sql.CLEANED_LIST},
           list_filter(by_history, lambda name: name <> '') AS from_history,
           list_filter(by_cohort, lambda name: name <> '') AS from_cohort
    FROM (SELECT * REPLACE ({_expand_template("coalesce($, earlier_$, typical_$) AS $")}),
                 [{_expand_template("if($ IS NULL AND earlier_$ IS NOT NULL, '$', '')")}] AS by_history,
                 [{_expand_template("if(coalesce($, earlier_$) IS NULL AND typical_$ NOTNULL, '$', '')")}]
                     AS by_cohort
          FROM sources)"""

DISEASE_ONSET_CURVES_SQL = f"""
    WITH labelled AS (SELECT * FROM {sql.HISTORIES} WHERE cardio IN (0, 1)),
    starts AS (
        SELECT * FROM labelled
        QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY examined_at, id) = 1),
    ends AS (
        SELECT patient_id, max(cardio) AS fell_ill,
               coalesce(min(examined_at) FILTER (cardio = 1), max(examined_at)) AS ended_at
        FROM labelled GROUP BY ALL),
    days AS (
        SELECT bp_category,
               ((epoch_us(ended_at) - epoch_us(examined_at)) // 86400000000)::INT AS follow_day,
               count(*) FILTER (fell_ill = 1) AS new_cases,
               count(*) FILTER (fell_ill = 0) AS censored
        FROM starts JOIN ends USING (patient_id) WHERE cardio = 0 GROUP BY ALL)
    SELECT *, product(1 - new_cases / followed)
              OVER (PARTITION BY bp_category ORDER BY follow_day) AS disease_free_share
    FROM (SELECT bp_category, follow_day,
                 sum(new_cases + censored)
                 OVER (PARTITION BY bp_category ORDER BY follow_day DESC)::BIGINT AS followed,
                 new_cases, censored
          FROM days)"""
