"""Queries that replay full tables through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.files import PARSED
from cohortrisk.plans.inputs import load_served_forest
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.streaming.exams import (
    ExamCleaningJob,
    DailyIntakeJob,
    RiskReportsJob,
    SustainedPressureAlertsJob,
)
from cohortrisk.streaming.replay import backfill
from cohortrisk.streaming.requests import RequestAssessmentJob, OutcomeMatchingJob


def stream_clean_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming exam file lines, appending each to the cleaned table exactly once."""
    return backfill(ExamCleaningJob(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_risk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the nine risk reports incrementally, deduplicating redelivered exams."""
    return backfill(RiskReportsJob(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_daily_clinic_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily exams, rejections and dangerous blood pressures by clinic, late data included."""
    return backfill(DailyIntakeJob(spark, new_scratch_path(spark, "stream")), data_dir)


def stream_sustained_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for patients whose three latest exams all show dangerous blood pressure."""
    return backfill(
        SustainedPressureAlertsJob(spark, new_scratch_path(spark, "stream")), data_dir
    )


def stream_assess_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each incoming request once and quarantine invalid requests."""
    model = load_served_forest(spark, data_dir)
    return backfill(
        RequestAssessmentJob(spark, new_scratch_path(spark, "stream"), model), data_dir
    )


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the diagnosis and request streams to detect incorrect predictions early."""
    model = load_served_forest(spark, data_dir)
    return backfill(
        OutcomeMatchingJob(spark, new_scratch_path(spark, "stream"), model), data_dir
    )


STREAM_CLEAN_EXAM_FILES_SQL = f"""
    SELECT line_id, file_name, {sql.CLEANED_LIST} FROM {sql.cleaned(PARSED)}"""

STREAM_RISK_REPORTS_SQL = sql.risk_reports_sql(sql.cleaned(sql.DISTINCT_EXAMS))

STREAM_DAILY_CLINIC_INTAKE_SQL = f"""
    SELECT clinic_id, examined_at::DATE AS exam_day, count(*) AS raw_rows,
           count(*) FILTER {sql.IS_PLAUSIBLE_EXAM} AS clean_rows,
           count(*) FILTER ({sql.IS_PLAUSIBLE_EXAM} AND cardio = 1) AS sick_rows,
           count(*) FILTER ({sql.IS_PLAUSIBLE_EXAM} AND {sql.IS_DANGEROUS_PRESSURE}) AS danger_rows
    FROM exams WHERE examined_at IS NOT NULL GROUP BY ALL"""

STREAM_SUSTAINED_PRESSURE_ALERTS_SQL = f"""
    SELECT patient_id, arg_min(id, recency) AS latest_exam_id, min(examined_at)::DATE AS first_day,
           max(ap_hi) AS peak_ap_hi
    FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY examined_at DESC, id DESC)
                    AS recency
          FROM {sql.HISTORIES})
    WHERE recency <= 3 GROUP BY patient_id HAVING count(*) FILTER {sql.IS_DANGEROUS_PRESSURE} = 3"""

STREAM_ASSESS_REQUESTS_SQL = f"""
    SELECT request_id, 100 * score AS probability_pct, {sql.VERDICT} AS verdict,
           {sql.ADVICE} AS advice
    FROM {sql.with_forest_scores(sql.DISTINCT_REQUESTS)}"""

STREAM_REQUEST_OUTCOMES_SQL = f"""
    SELECT DISTINCT outcome_id, request_id, cardio, 100 * score AS probability_pct,
           (score > 0.5)::INT AS prediction, prediction = cardio AS correct
    FROM request_outcomes JOIN {sql.with_forest_scores(sql.DISTINCT_REQUESTS)} USING (request_id)
    WHERE cardio IN (0, 1)
      AND confirmed_at BETWEEN submitted_at AND submitted_at + INTERVAL 720 HOURS"""
