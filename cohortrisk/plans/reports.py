"""Disease rate reports over the cleaned exams. None of these queries deduplicate their input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.reports import analyze
from cohortrisk.operators import breakdowns, rates
from cohortrisk.operators.sql import RATE_REPORT_TEMPLATE, preview, run_sql
from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.inputs import load_cleaned_exams, write_cleaned_exams
from cohortrisk.schemas import CLEANED_COLUMNS, FACTORS
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.sources.tables import load_table

LIFESTYLE_SUMMARY = """
    SELECT smoke, alco, active, count(*) AS exams, max(bmi) AS highest_bmi,
           avg(ap_hi - ap_lo) AS mean_pulse_pressure, avg(cardio) AS disease_rate
    FROM cardio_table
    GROUP BY smoke, alco, active
    ORDER BY exams DESC, smoke NULLS FIRST, alco NULLS FIRST, active NULLS FIRST"""


def build_risk_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, run the analysis job on it, and return the nine stored reports."""
    output_dir = new_scratch_path(spark, "reports")
    return analyze(spark, write_cleaned_exams(spark, data_dir, output_dir), output_dir)


def risk_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by age group."""
    return rates.build_report(load_cleaned_exams(spark, data_dir), rates.AGE_REPORT)


def risk_by_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by BMI category."""
    return rates.build_report(load_cleaned_exams(spark, data_dir), rates.BMI_REPORT)


def risk_by_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by blood pressure stage."""
    return rates.build_report(
        load_cleaned_exams(spark, data_dir), rates.PRESSURE_REPORT
    )


def risk_by_factor(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the disease rate and share of all cases for each category of the given factors."""
    return rates.compute_factor_rates(load_cleaned_exams(spark, data_dir), factors)


def sql_report_by_column(
    spark: SparkSession,
    data_dir: str,
    column: str = "age_years",
    statement: str = RATE_REPORT_TEMPLATE,
) -> DataFrame:
    """Build a disease rate report for any column of ``cardio_table`` from a SQL template."""
    exams = load_cleaned_exams(spark, data_dir).select("id", *CLEANED_COLUMNS)
    return run_sql(exams, statement, columns={"column": column})


def adhoc_sql_on_cleaned(
    spark: SparkSession,
    data_dir: str,
    statement: str = LIFESTYLE_SUMMARY,
    rows: int = 20,
) -> DataFrame:
    """Preview an ad hoc query on ``cardio_table``; the default lists the most common lifestyles."""
    exams = load_cleaned_exams(spark, data_dir).select("id", *CLEANED_COLUMNS)
    return preview(run_sql(exams, statement), rows)


def risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a disease rate cube over age, BMI, blood pressure and gender for drill-down."""
    return breakdowns.rate_cube(load_cleaned_exams(spark, data_dir))


def risk_by_factor_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate for each pair of report dimensions to show where risks compound."""
    return breakdowns.two_way_rates(load_cleaned_exams(spark, data_dir))


def riskiest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 blood pressure, age, cholesterol and BMI profiles by disease rate."""
    return breakdowns.top_profiles(load_cleaned_exams(spark, data_dir))


def regional_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the disease rate by clinic, district and province, with a grand total."""
    clinics = load_table(spark, data_dir, "clinics")
    return breakdowns.regional_rates(load_cleaned_exams(spark, data_dir), clinics)


def monthly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and three-month rolling disease rates by blood pressure stage."""
    return breakdowns.monthly_rates(load_cleaned_exams(spark, data_dir))


def pressure_ladder_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the disease rate by blood pressure stage and advice level to expose mismatches."""
    return breakdowns.rates_by_pressure_and_advice(load_cleaned_exams(spark, data_dir))


def _rate_by_sql(keys: str) -> str:
    return f"SELECT {keys}, {sql.RATE_AGGREGATES} FROM {sql.CLEANED} GROUP BY ALL"


BUILD_RISK_REPORTS_SQL = sql.risk_reports_sql(sql.CLEANED)
RISK_BY_AGE_SQL = _rate_by_sql("age_group")
RISK_BY_BMI_SQL = _rate_by_sql("bmi_category")
RISK_BY_PRESSURE_SQL = _rate_by_sql("bp_category")
SQL_REPORT_BY_COLUMN_SQL = _rate_by_sql("age_years AS category")

FACTOR_RATES = sql.union_all(
    _rate_by_sql(f"'{name}' AS factor, {name} AS category") for name in sql.FACTOR_NAMES
)
RISK_BY_FACTOR_SQL = f"""
    SELECT *, 100 * sick_people / nullif(sum(sick_people) OVER (PARTITION BY factor), 0)
              AS case_share_pct
    FROM ({FACTOR_RATES})"""

ADHOC_SQL_ON_CLEANED_SQL = (
    f"WITH cardio_table AS {sql.CLEANED} {LIFESTYLE_SUMMARY} LIMIT 20"
)

RISK_CUBE_SQL = f"""
    SELECT grouping(age_group, bmi_category, bp_category, gender)::INT AS rolled_up,
           age_group, bmi_category, bp_category, gender, {sql.RATE_AGGREGATES}
    FROM {sql.CLEANED}
    GROUP BY CUBE (age_group, bmi_category, bp_category, gender) HAVING count(*) > 0"""

RISK_BY_FACTOR_PAIR_SQL = f"WITH cleaned AS MATERIALIZED {sql.CLEANED} " + sql.union_all(
    f"""SELECT '{a}' AS report_a, {sql.REPORT_COLUMNS[a]}::VARCHAR AS category_a,
               '{b}' AS report_b, {sql.REPORT_COLUMNS[b]}::VARCHAR AS category_b, {sql.RATE_AGGREGATES}
        FROM cleaned GROUP BY category_a, category_b"""
    for a in sql.REPORT_COLUMNS
    for b in sql.REPORT_COLUMNS
    if a < b
)

RISKIEST_PROFILES_SQL = f"""
    SELECT row_number() OVER (ORDER BY risk_percentage DESC, total_people DESC, bp_category,
                              age_group, cholesterol NULLS FIRST, bmi_category)::INT AS risk_rank, *
    FROM ({_rate_by_sql("bp_category, age_group, cholesterol, bmi_category")})
    WHERE total_people >= 30 AND risk_percentage IS NOT NULL
    QUALIFY risk_rank <= 20"""

REGIONAL_RISK_ROLLUP_SQL = f"""
    SELECT CASE WHEN grouping(province) = 1 THEN 'all' WHEN grouping(district) = 1 THEN 'province'
                WHEN grouping(clinic_id) = 1 THEN 'district' ELSE 'clinic' END AS area_level,
           province, district, clinic_id, {sql.RATE_AGGREGATES}
    FROM {sql.CLEANED} LEFT JOIN clinics USING (clinic_id)
    GROUP BY ROLLUP (province, district, clinic_id) HAVING count(*) > 0"""

MONTHLY_RISK_TREND_SQL = f"""
    SELECT *, sum(total_people) OVER recent::BIGINT AS moving_people,
           100 * sum(sick_people) OVER recent / moving_people AS moving_risk_pct
    FROM ({_rate_by_sql("date_trunc('month', examined_at)::DATE AS exam_month, bp_category")})
    WHERE exam_month IS NOT NULL
    WINDOW recent AS (PARTITION BY bp_category ORDER BY exam_month
                      RANGE INTERVAL 2 MONTHS PRECEDING)"""

PRESSURE_LADDER_CONFLICTS_SQL = _rate_by_sql(
    f"""bp_category,
        CASE WHEN {sql.IS_DANGEROUS_PRESSURE} THEN 'bp_danger'
             WHEN ap_hi >= 130 OR ap_lo >= 85 THEN 'bp_elevated' ELSE 'none' END AS advice_level"""
)
