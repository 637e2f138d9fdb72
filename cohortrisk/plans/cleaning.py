"""Queries that clean the typed exam records and report on data quality."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.intake import quarantine
from cohortrisk.operators.cleaning import with_bands, with_labels
from cohortrisk.operators.quality import check_counts, clinic_quality, column_profile
from cohortrisk.operators.repairs import find_duplicate_visits, suggest_repairs
from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.inputs import load_cleaned_exams
from cohortrisk.schemas import CLEANED_COLUMNS, FACTORS, LABEL
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.sources.tables import load_table


def clean_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plausible exams with age in years and BMI, keeping ``id`` for traceability."""
    return load_cleaned_exams(spark, data_dir).select("id", *CLEANED_COLUMNS)


def cleaning_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records before and after cleaning, and those rejected by each check."""
    return check_counts(load_table(spark, data_dir, "exams"))


def quarantine_implausible_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records with all their rejection reasons, for clinics to correct."""
    quarantined = quarantine(
        load_table(spark, data_dir, "exams"), new_scratch_path(spark, "intake")
    )
    return quarantined.select(
        "id", "clinic_id", "height", "weight", "ap_hi", "ap_lo", "reasons"
    )


def exam_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns before and after cleaning: missing and distinct counts, range, mean, stddev."""
    return column_profile(load_table(spark, data_dir, "exams"))


def clinic_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each clinic's duplicate, rejected, unlabelled, late and rounded-to-ten records."""
    return clinic_quality(
        load_table(spark, data_dir, "exams"), load_table(spark, data_dir, "clinics")
    )


def double_entered_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits entered under different ids, which inflate every report's counts."""
    return find_duplicate_visits(load_table(spark, data_dir, "exams"))


def suggest_exam_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest possible data entry errors and corrected values for each rejected exam."""
    return suggest_repairs(load_table(spark, data_dir, "exams"))


def decode_exam_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records with age, BMI and pressure bands, and factor codes mapped to labels."""
    decoded = with_labels(with_bands(load_cleaned_exams(spark, data_dir)))
    label_cols = [f"{factor}_label" for factor in FACTORS]
    return decoded.select(
        "id", "age_group", "bmi_category", "bp_category", *label_cols, LABEL
    )


CLEAN_EXAMS_SQL = f"SELECT id, {sql.CLEANED_LIST} FROM {sql.CLEANED}"

CHECKED = """(
    SELECT *, list_filter([
        if(ap_hi BETWEEN 70 AND 240, NULL, 'systolic'),
        if(ap_lo BETWEEN 50 AND 150, NULL, 'diastolic'),
        if(ap_hi > ap_lo, NULL, 'pressure_order'),
        if(height BETWEEN 100 AND 220, NULL, 'height'),
        if(weight BETWEEN 30 AND 250, NULL, 'weight')], lambda name: name IS NOT NULL) AS reasons
    FROM exams)"""

CLEANING_CHECK_COUNTS_SQL = sql.union_all(
    f"""SELECT '{name}' AS check_name, count(*) FILTER ('{name}' IN reasons) AS failed_rows,
               count(*) FILTER ({null_predicate}) AS missing_rows,
               count(*) FILTER (reasons = ['{name}']) AS sole_reason_rows,
               count(*) AS raw_rows, count(*) FILTER (len(reasons) = 0) AS clean_rows
        FROM {CHECKED}"""
    for name, null_predicate in [
        ("systolic", "ap_hi IS NULL"),
        ("diastolic", "ap_lo IS NULL"),
        ("pressure_order", "ap_hi IS NULL OR ap_lo IS NULL"),
        ("height", "height IS NULL"),
        ("weight", "weight IS NULL"),
    ]
)

QUARANTINE_IMPLAUSIBLE_EXAMS_SQL = f"""
    SELECT id, clinic_id, height, weight, ap_hi, ap_lo, reasons
    FROM {CHECKED} WHERE len(reasons) > 0"""

EXAM_COLUMN_PROFILE_SQL = sql.union_all(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(v) AS missing_count, count(DISTINCT v) AS distinct_count,
               min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
               stddev_samp(v) AS std_value
        FROM (SELECT if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS v
              FROM exams WHERE {predicate})"""
    for stage, predicate in [("raw", "true"), ("clean", sql.IS_PLAUSIBLE_EXAM)]
    for name in [
        "age",
        "height",
        "weight",
        "ap_hi",
        "ap_lo",
        "cardio",
        *sql.FACTOR_NAMES,
    ]
)

CLINIC_DATA_QUALITY_SQL = f"""
    SELECT clinic_id, clinic_name, count(*) AS delivered_rows, count(DISTINCT id) AS exam_count,
           count(DISTINCT id) FILTER ({sql.IS_PLAUSIBLE_EXAM} IS NOT TRUE) AS rejected_exams,
           count(DISTINCT id) FILTER (cardio IS NULL) AS unlabelled_exams,
           count(DISTINCT id) FILTER (received_at > examined_at + INTERVAL 24 HOURS) AS late_exams,
           count(DISTINCT id) FILTER ({sql.IS_PLAUSIBLE_EXAM} AND ap_hi % 10 = 0 AND ap_lo % 10 = 0)
               AS rounded_exams,
           100 * rejected_exams / exam_count AS rejected_pct
    FROM exams LEFT JOIN clinics USING (clinic_id) GROUP BY clinic_id, clinic_name"""

DOUBLE_ENTERED_VISITS_SQL = """
    SELECT min(id) AS first_id, max(id) AS last_id, count(DISTINCT id) AS entries,
           patient_id, clinic_id, examined_at::DATE AS exam_day
    FROM exams WHERE patient_id IS NOT NULL AND examined_at IS NOT NULL
    GROUP BY patient_id, clinic_id, examined_at, age, gender, height, weight, ap_hi, ap_lo,
             cholesterol, gluc, smoke, alco, active, cardio
    HAVING first_id < last_id"""

SUGGEST_EXAM_REPAIRS_SQL = sql.union_all(
    f"""SELECT DISTINCT id, clinic_id, '{error_type}' AS mistake, height, weight, ap_hi, ap_lo
        FROM (SELECT * REPLACE ({repair_expr}) FROM exams WHERE {sql.IS_PLAUSIBLE_EXAM} IS NOT TRUE)
        WHERE {sql.IS_PLAUSIBLE_EXAM}"""
    for error_type, repair_expr in [
        ("pressures_swapped", "ap_lo AS ap_hi, ap_hi AS ap_lo"),
        ("systolic_negative", "try(-ap_hi) AS ap_hi"),
        ("systolic_missing_digit", "try(ap_hi * 10) AS ap_hi"),
        ("systolic_extra_digit", "ap_hi // 10 AS ap_hi"),
        ("systolic_holds_both", "if(ap_hi % 100 = ap_lo, ap_hi // 100, NULL) AS ap_hi"),
        ("diastolic_missing_digit", "try(ap_lo * 10) AS ap_lo"),
        ("diastolic_extra_digit", "ap_lo // 10 AS ap_lo"),
        ("pressures_in_cmhg", "try(ap_hi * 10) AS ap_hi, try(ap_lo * 10) AS ap_lo"),
        ("height_in_millimetres", "height // 10 AS height"),
        ("height_missing_metre", "if(height >= 30, try(height + 100), NULL) AS height"),
        ("weight_in_grams", "weight / 1000 AS weight"),
        ("weight_missing_point", "weight / 10 AS weight"),
        (
            "inches_and_pounds",
            "try(round(height * 2.54)::INT) AS height, weight * 0.45359237 AS weight",
        ),
    ]
)

DECODE_EXAM_LABELS_SQL = f"""
    SELECT id, age_group, bmi_category, bp_category,
           CASE gender WHEN 1 THEN 'Nu' WHEN 2 THEN 'Nam' END AS gender_label,
           CASE COLUMNS('^(cholesterol|gluc)$')
                WHEN 1 THEN 'B.Thuong' WHEN 2 THEN 'Cao' WHEN 3 THEN 'Rat cao' END AS "\\1_label",
           CASE COLUMNS('^(smoke|alco|active)$')
                WHEN 0 THEN 'Khong' WHEN 1 THEN 'Co' END AS "\\1_label",
           cardio
    FROM {sql.CLEANED}"""
