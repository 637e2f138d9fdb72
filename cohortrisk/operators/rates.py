"""Compute disease rates by group and build the nine standard risk reports.

Multi-dimension reports pre-aggregate by each combination of values and unpivot only those counts.
The records are therefore scanned once, and each task shuffles at most one row per combination
regardless of skew.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.columns import percent
from cohortrisk.operators.cleaning import with_bands
from cohortrisk.schemas import FACTORS, LABEL

COUNT_COLUMNS = ("total_people", "sick_people")
MEASURES = (*COUNT_COLUMNS, "risk_percentage")


class Report(NamedTuple):
    """A report definition: its name, grouping column, and that column's published name and type."""

    name: str
    column: str
    key: str = "category"
    key_type: str = "int"


AGE_REPORT = Report("risk_age", "age_group", "age_group", "string")
BMI_REPORT = Report("risk_bmi", "bmi_category", "bmi_category", "string")
PRESSURE_REPORT = Report("risk_bp", "bp_category", "bp_category", "string")
FACTOR_REPORTS = {factor: Report(f"risk_{factor}", factor) for factor in FACTORS}
REPORTS = (AGE_REPORT, BMI_REPORT, PRESSURE_REPORT, *FACTOR_REPORTS.values())


def outcome_count_aggregates(label: str = LABEL) -> dict[str, Column]:
    """Return total and case count aggregates. Unlabelled records count only toward the total."""
    return {"total_people": F.count("*"), "sick_people": F.sum(label)}


def count_by_group(
    records: DataFrame,
    by: Sequence[Column | str],
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute counts per group, using ``outcome_count_aggregates`` by default."""
    aggregates = aggregates or outcome_count_aggregates()
    return records.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def sum_aggregates(columns: Sequence[str] = COUNT_COLUMNS) -> list[Column]:
    """Return sum aggregates that roll up counts from finer-grained groups."""
    return [F.sum(name).alias(name) for name in columns]


def with_rate(counts: DataFrame) -> DataFrame:
    """Add ``risk_percentage`` to two decimals. Divides before scaling, so 23 of 160 gives 14.37."""
    return counts.withColumn(
        "risk_percentage", F.round(percent("sick_people", "total_people"), 2)
    )


def outcome_rate(
    records: DataFrame, by: Sequence[Column | str], label: str = LABEL
) -> DataFrame:
    """Compute the record count, case count and disease rate of each non-empty group."""
    return with_rate(count_by_group(records, by, outcome_count_aggregates(label)))


def share_of_total(value_column: str, partition_by: Sequence[str] = ()) -> Column:
    """Return ``value_column`` as a percentage of its window total. Intended for aggregated rows."""
    return percent(
        value_column, F.sum(value_column).over(Window.partitionBy(*partition_by))
    )


def build_report(cleaned: DataFrame, report: Report) -> DataFrame:
    """Build a single report in its published schema, sorted by ascending key."""
    key = F.col(report.column).alias(report.key)
    return outcome_rate(with_bands(cleaned), [key]).orderBy(report.key)


def count_by_report(
    cleaned: DataFrame,
    aggregates: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
    reports: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Compute additive counts per ``by`` group, ``report`` and ``category`` (cast to string)."""
    return count_by_category(with_bands(cleaned), aggregates, by, reports)


def count_by_category(
    banded: DataFrame,
    aggregates: Mapping[str, Column] | None = None,
    by: Sequence[str] = (),
    reports: Sequence[Report] = REPORTS,
) -> DataFrame:
    """Like ``count_by_report``, for records that already have the band columns."""
    aggregates = aggregates or outcome_count_aggregates()
    counts = count_by_group(
        banded, [*by, *(report.column for report in reports)], aggregates
    )
    categories = [
        F.col(report.column).cast("string").alias(report.name) for report in reports
    ]
    return (
        counts.unpivot([*by, *aggregates], categories, "report", "category")
        .groupBy(*by, "report", "category")
        .agg(*sum_aggregates(list(aggregates)))
    )


def build_all_reports(
    cleaned: DataFrame, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Build the reports as one long table of ``report``, ``category`` and the three measures."""
    return with_rate(count_by_report(cleaned, reports=reports))


def extract_report(long_table: DataFrame, report: Report) -> DataFrame:
    """Extract one report from the long table, restoring its published key name and type."""
    key = F.col("category").try_cast(report.key_type).alias(report.key)
    return long_table.where(F.col("report") == report.name).select(key, *MEASURES)


def to_long_table(report_df: DataFrame, report: Report) -> DataFrame:
    """Convert a published report to the long table schema."""
    category = F.col(report.key).cast("string").alias("category")
    return report_df.select(F.lit(report.name).alias("report"), category, *MEASURES)


def compute_factor_rates(
    cleaned: DataFrame, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Compute the marginal disease rate and share of all cases for each code of each factor."""
    counts = (
        count_by_group(cleaned, factors)
        .unpivot(list(COUNT_COLUMNS), list(factors), "factor", "category")
        .groupBy("factor", "category")
        .agg(*sum_aggregates())
    )
    return with_rate(counts).withColumn(
        "case_share_pct", share_of_total("sick_people", ["factor"])
    )
