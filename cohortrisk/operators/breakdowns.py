"""Disease rates aggregated across multiple dimensions, by region and over time."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.advice import pressure_advice_level
from cohortrisk.functions.columns import lookup, truncate_to_month, percent
from cohortrisk.operators.cleaning import is_labelled, with_bands
from cohortrisk.operators.quality import with_clinic_name
from cohortrisk.operators.rates import (
    COUNT_COLUMNS,
    REPORTS,
    Report,
    outcome_rate,
    sum_aggregates,
    count_by_group,
    with_rate,
)

CUBE_DIMENSIONS = ("age_group", "bmi_category", "bp_category", "gender")
PROFILE_DIMENSIONS = ("bp_category", "age_group", "cholesterol", "bmi_category")

# Area levels keyed by grouping ID, which has one bit set for each rolled-up column.
AREA_LEVELS = {0b000: "clinic", 0b001: "district", 0b011: "province", 0b111: "all"}


def rate_cube(
    cleaned_df: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute rates with all subtotals. ``rolled_up`` is the grouping ID (last dimension = bit 0)."""
    cube_df = (
        count_by_group(with_bands(cleaned_df), dimensions)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_aggregates())
    )
    return with_rate(cube_df.select("rolled_up", *dimensions, *COUNT_COLUMNS))


def two_way_rates(
    cleaned_df: DataFrame, reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Compute rates for the observed category combinations of each pair of reports."""
    pair_exprs = [
        f"named_struct('report_a', '{a.name}', 'category_a', string({a.column}), "
        f"'report_b', '{b.name}', 'category_b', string({b.column}))"
        for a, b in combinations(sorted(reports), 2)
    ]
    return with_rate(
        count_by_group(with_bands(cleaned_df), [report.column for report in reports])
        .select(F.inline(F.array(*map(F.expr, pair_exprs))), *COUNT_COLUMNS)
        .groupBy("report_a", "category_a", "report_b", "category_b")
        .agg(*sum_aggregates())
    )


def top_profiles(
    cleaned_df: DataFrame, top_n: int = 20, min_people: int = 30
) -> DataFrame:
    """Return the highest-rate profiles, excluding groups too small for a reliable rate."""
    sort_keys = [F.desc("risk_percentage"), F.desc("total_people"), *PROFILE_DIMENSIONS]
    return (
        outcome_rate(with_bands(cleaned_df), PROFILE_DIMENSIONS)
        .where(
            (F.col("total_people") >= min_people) & F.col("risk_percentage").isNotNull()
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_keys)).alias("risk_rank"), "*")
    )


def regional_rates(cleaned_df: DataFrame, clinics: DataFrame) -> DataFrame:
    """Roll up rates by clinic, district, province and overall. Unmatched clinics get a null area."""
    area_cols = ["province", "district", "clinic_id"]
    return with_rate(
        count_by_group(cleaned_df, ["clinic_id"])
        .join(clinics.select(area_cols), "clinic_id", "left")
        .rollup(*area_cols)
        .agg(F.grouping_id().alias("level"), *sum_aggregates())
        .select(
            lookup("level", AREA_LEVELS).alias("area_level"), *area_cols, *COUNT_COLUMNS
        )
    )


def standardised_rates(
    cleaned_df: DataFrame,
    clinics: DataFrame,
    strata: Sequence[str] = ("age_group", "gender"),
) -> DataFrame:
    """Compute each clinic's observed-to-expected case ratio, using service-wide stratum rates."""
    # Each window partition holds one pre-aggregated row per clinic, not individual records.
    stratum_window = Window.partitionBy(*strata)
    stratum_rate = F.sum("sick_people").over(stratum_window) / F.sum(
        "total_people"
    ).over(stratum_window)
    clinic_stats = (
        count_by_group(
            with_bands(cleaned_df.where(is_labelled())), ["clinic_id", *strata]
        )
        .withColumn("expected_sick", F.col("total_people") * stratum_rate)
        .groupBy("clinic_id")
        .agg(*sum_aggregates([*COUNT_COLUMNS, "expected_sick"]))
        .withColumn("standardised_ratio", F.try_divide("sick_people", "expected_sick"))
    )
    return with_clinic_name(clinic_stats, clinics)


def monthly_rates(
    cleaned_df: DataFrame, group_col: str = "bp_category", months: int = 3
) -> DataFrame:
    """Compute rates by exam month, with a rolling rate over the last ``months`` calendar months."""
    dated_df = with_bands(cleaned_df.where(F.col("examined_at").isNotNull()))
    month_index = F.year("exam_month") * 12 + F.month("exam_month")
    rolling_window = (
        Window.partitionBy(group_col).orderBy(month_index).rangeBetween(1 - months, 0)
    )
    rolling_total = F.sum("total_people").over(rolling_window)
    rolling_rate = percent(F.sum("sick_people").over(rolling_window), rolling_total)
    monthly_df = outcome_rate(
        dated_df, [truncate_to_month("examined_at").alias("exam_month"), group_col]
    )
    return monthly_df.withColumns(
        {"moving_people": rolling_total, "moving_risk_pct": rolling_rate}
    )


def rates_by_pressure_and_advice(cleaned_df: DataFrame) -> DataFrame:
    """Compute rates by blood pressure stage and advice level, which use different thresholds."""
    advice_level = pressure_advice_level().alias("advice_level")
    return outcome_rate(with_bands(cleaned_df), ["bp_category", advice_level])
