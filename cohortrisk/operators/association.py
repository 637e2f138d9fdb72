"""Measures of association between each report dimension and disease, on labelled records only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.bands import (
    AGE_BANDS,
    BMI_BANDS,
    FACTOR_LABELS,
    PRESSURE_BANDS,
)
from cohortrisk.functions.columns import lookup
from cohortrisk.operators.cleaning import is_labelled
from cohortrisk.operators.rates import (
    AGE_REPORT,
    BMI_REPORT,
    FACTOR_REPORTS,
    PRESSURE_REPORT,
    REPORTS,
    count_by_report,
)
from cohortrisk.schemas import LABEL
from cohortrisk.sources.tables import from_records

Z_95 = 1.96

# Each report's baseline category is its lowest band or its lowest valid code.
BASELINES = {
    AGE_REPORT.name: AGE_BANDS[0],
    BMI_REPORT.name: BMI_BANDS[0],
    PRESSURE_REPORT.name: PRESSURE_BANDS[0],
    **{
        report.name: str(min(FACTOR_LABELS[factor]))
        for factor, report in FACTOR_REPORTS.items()
    },
}


def risks_against_baseline(cleaned_df: DataFrame) -> DataFrame:
    """Compute each category's relative risk and odds ratio (with 95% CI) against the baseline.

    All four values are null if any cell of the 2x2 contingency table is zero.
    """
    is_baseline = F.col("category") == lookup("report", BASELINES)

    def get_baseline_count(count_col: str) -> Column:
        baseline_count = F.when(is_baseline, F.col(count_col)).otherwise(0)
        return F.sum(baseline_count).over(Window.partitionBy("report"))

    cells = ("sick_people", "healthy_people", "baseline_sick", "baseline_healthy")
    a, b, c, d = (F.col(name).cast("double") for name in cells)
    odds_ratio = (a * d) / (b * c)
    error_factor = F.exp(Z_95 * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    measures = {
        "relative_risk": (a / (a + b)) / (c / (c + d)),
        "odds_ratio": odds_ratio,
        "odds_low": odds_ratio / error_factor,
        "odds_high": odds_ratio * error_factor,
    }
    return (
        _count_outcomes_by_category(cleaned_df)
        .withColumn("baseline_sick", get_baseline_count("sick_people"))
        .withColumn("baseline_healthy", get_baseline_count("healthy_people"))
        .where(~is_baseline)
        .withColumns(
            {name: F.when(F.least(*cells) > 0, expr) for name, expr in measures.items()}
        )
    )


def chi_square_tests(cleaned_df: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each report's categories and disease."""
    report_window = Window.partitionBy("report")
    outcomes = [F.col("sick_people"), F.col("healthy_people")]
    row_total = sum(outcomes)

    def chi_square_term(observed: Column) -> Column:
        expected = row_total * (
            F.sum(observed).over(report_window) / F.sum(row_total).over(report_window)
        )
        return F.coalesce(
            F.try_divide((observed - expected) ** 2, expected), F.lit(0.0)
        )

    num_outcomes = sum((F.sum(outcome) > 0).cast("int") for outcome in outcomes)
    stats_df = (
        _count_outcomes_by_category(cleaned_df)
        .withColumn("deviation", sum(map(chi_square_term, outcomes)))
        .groupBy("report")
        .agg(
            F.sum(row_total).alias("exam_count"),
            F.sum("deviation").alias("chi_square"),
            ((F.count("*") - 1) * (num_outcomes - 1))
            .cast("int")
            .alias("degrees_of_freedom"),
        )
        .withColumn("cramers_v", F.expr("least(sqrt(chi_square / exam_count), 1)"))
    )
    reports_df = from_records(
        cleaned_df.sparkSession, [(report.name,) for report in REPORTS], "report string"
    )
    return reports_df.join(stats_df, "report", "left").fillna(0, ["exam_count"])


def _count_outcomes_by_category(cleaned_df: DataFrame) -> DataFrame:
    count_exprs = {
        "sick_people": F.sum(LABEL),
        "healthy_people": F.sum(1 - F.col(LABEL)),
    }
    return count_by_report(cleaned_df.where(is_labelled()), count_exprs).where(
        F.col("category").isNotNull()
    )
