"""Queries that summarise the cohort and measure associations between risk factors and disease."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.models.clusters import cluster_exams
from cohortrisk.models.odds import odds_ratios
from cohortrisk.operators.association import chi_square_tests, risks_against_baseline
from cohortrisk.operators.breakdowns import standardised_rates
from cohortrisk.operators.correlation import correlations
from cohortrisk.operators.sketches import (
    estimate_distinct_patients,
    estimate_measurement_percentiles,
)
from cohortrisk.plans import shared_sql as sql
from cohortrisk.plans.inputs import load_cleaned_exams, load_exam_examples
from cohortrisk.schemas import FEATURES, LABEL
from cohortrisk.sources.tables import load_table


def relative_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report category's relative risk and odds ratio (with CI) against its baseline."""
    return risks_against_baseline(load_cleaned_exams(spark, data_dir))


def factor_association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of association with disease for each of the nine report dimensions."""
    return chi_square_tests(load_cleaned_exams(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations across the features and the label."""
    return correlations(load_exam_examples(spark, data_dir), [*FEATURES, LABEL])


def clinic_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each clinic's observed and expected cases, standardised by age and gender."""
    return standardised_rates(
        load_cleaned_exams(spark, data_dir), load_table(spark, data_dir, "clinics")
    )


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each factor's odds ratio adjusted for the others, unlike the univariate reports."""
    return odds_ratios(load_exam_examples(spark, data_dir)).drop("converged")


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exams into five clusters by age, BMI and blood pressure, each with its disease rate."""
    return cluster_exams(load_cleaned_exams(spark, data_dir).dropDuplicates(["id"]))


def approx_measurement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate blood pressure, weight and BMI percentiles by gender and age band."""
    return estimate_measurement_percentiles(load_cleaned_exams(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct examined and sick patients by pressure stage, by month and overall."""
    return estimate_distinct_patients(load_cleaned_exams(spark, data_dir))


OUTCOMES = f"""(
    SELECT report, category, count(*) FILTER (cardio = 1) AS a, count(*) FILTER (cardio = 0) AS b
    FROM {sql.unpivot_categories(sql.LABELLED)} WHERE category IS NOT NULL GROUP BY ALL)"""

RELATIVE_RISKS_SQL = f"""
    WITH marked AS (
        SELECT *, CASE WHEN report IN ('risk_age', 'risk_bmi', 'risk_bp') THEN category LIKE '1.%'
                       WHEN report IN ('risk_smoke', 'risk_alco', 'risk_active') THEN category = '0'
                       ELSE category = '1' END AS is_baseline
        FROM {OUTCOMES}),
    tables AS (
        SELECT report, category, a, b, coalesce(c, 0) AS c, coalesce(d, 0) AS d
        FROM marked
        LEFT JOIN (SELECT report, a AS c, b AS d FROM marked WHERE is_baseline) USING (report)
        WHERE NOT is_baseline)
    SELECT report, category, a AS sick_people, b AS healthy_people,
           c AS baseline_sick, d AS baseline_healthy,
           if(least(a, b, c, d) > 0, (a / (a + b)) / (c / (c + d)), NULL) AS relative_risk,
           if(least(a, b, c, d) > 0, (a * d) / (b * c), NULL) AS odds_ratio,
           odds_ratio / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_low,
           odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS odds_high
    FROM tables"""

FACTOR_ASSOCIATION_TESTS_SQL = f"""
    WITH margins AS (
        SELECT *, sum(a) OVER whole AS sick, sum(b) OVER whole AS healthy,
               (a + b) * sick / (sick + healthy) AS expected_a,
               (a + b) * healthy / (sick + healthy) AS expected_b
        FROM {OUTCOMES} WINDOW whole AS (PARTITION BY report))
    SELECT report, coalesce(sum(a + b), 0)::BIGINT AS exam_count,
           sum(if(sick * healthy = 0, 0, (a - expected_a) ** 2 / expected_a
                                         + (b - expected_b) ** 2 / expected_b)) AS chi_square,
           ((count(*) - 1) * sign(max(sick * healthy)))::INT AS degrees_of_freedom,
           sqrt(chi_square / exam_count) AS cramers_v
    FROM (SELECT unnest({list(sql.REPORT_COLUMNS)}) AS report)
    LEFT JOIN margins USING (report)
    GROUP BY report"""

CORRELATED = [*sql.FEATURE_NAMES, "cardio"]
RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + count(*) OVER (PARTITION BY {name}) / 2 AS {name}_rank"
    for name in CORRELATED
)
FEATURE_CORRELATIONS_SQL = (
    f"WITH ranked AS MATERIALIZED (SELECT *, {RANKS} FROM {sql.EXAMPLES}) "
) + sql.union_all(
    f"""SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS exam_count,
               nullif(corr({col_a}, {col_b}), 'NaN') AS pearson,
               nullif(corr({col_a}_rank, {col_b}_rank), 'NaN') AS spearman
        FROM ranked""" for col_a, col_b in combinations(CORRELATED, 2)
)

CLINIC_STANDARDISED_RATES_SQL = f"""
    SELECT clinic_id, clinic_name, count(*) AS total_people, sum(cardio)::BIGINT AS sick_people,
           sum(stratum_rate) AS expected_sick,
           sick_people / nullif(expected_sick, 0) AS standardised_ratio
    FROM (SELECT *, avg(cardio) OVER (PARTITION BY age_group, gender) AS stratum_rate
          FROM {sql.LABELLED})
    LEFT JOIN clinics USING (clinic_id)
    GROUP BY clinic_id, clinic_name"""
