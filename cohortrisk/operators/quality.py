"""Data quality metrics for delivered examinations by check, column and clinic."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.checks import PLAUSIBILITY_CHECKS, Check, fails
from cohortrisk.functions.columns import all_not_null, percent
from cohortrisk.operators.cleaning import cleaning_totals
from cohortrisk.schemas import LABEL, RECORD_COLUMNS
from cohortrisk.sources.scratch import materialize
from cohortrisk.sources.tables import from_records

MEASURED_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "id")


def check_counts(
    records: DataFrame, checks: Sequence[Check] = PLAUSIBILITY_CHECKS
) -> DataFrame:
    """Count rows that fail each check, fail it due to nulls, or fail it alone, in a single pass."""
    failed_check_count = sum(check.fails().cast("int") for check in checks)
    check_aggregates = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.count_if(check.fails()).alias("failed_rows"),
            F.count_if(check.fails() & ~all_not_null(check.columns)).alias(
                "missing_rows"
            ),
            F.count_if(check.fails() & (F.col("failed_checks") == 1)).alias(
                "sole_reason_rows"
            ),
        )
        for check in checks
    ]
    return (
        records.withColumn("failed_checks", failed_check_count)
        .agg(F.array(*check_aggregates).alias("checks"), *cleaning_totals(checks))
        .select(F.inline("checks"), "raw_rows", "clean_rows")
    )


def column_profile(
    records: DataFrame,
    columns: Sequence[str] = MEASURED_COLUMNS,
    checks: Sequence[Check] = PLAUSIBILITY_CHECKS,
) -> DataFrame:
    """Profile numeric columns before and after cleaning.

    Reports missing and distinct counts, range, mean and standard deviation. Null, NaN and infinite
    values count as missing. All statistics derive from value counts built in a single scan.
    """
    group_keys = ["stage", "column_name"]
    value, frequency = F.col("value"), F.col("rows")
    numeric_columns = {name: F.col(name).cast("double") for name in columns}
    finite_columns = [
        F.when(F.abs(column) < math.inf, column).alias(name)
        for name, column in numeric_columns.items()
    ]
    counts = (
        records.select(fails(checks).alias("rejected"), *finite_columns)
        .unpivot("rejected", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("raw"), F.count_if(~F.col("rejected")).alias("clean"))
        .unpivot(["column_name", "value"], ["raw", "clean"], "stage", "rows")
        .where(frequency > 0)
    )
    counts = materialize(counts, "value-counts")
    non_null_count = F.sum(F.when(value.isNotNull(), frequency).otherwise(0))
    # One row per stage and column, so small enough to broadcast.
    means = counts.groupBy(group_keys).agg(
        F.try_divide(F.sum(value * frequency), non_null_count).alias("mean")
    )
    sum_of_squares = F.sum(frequency * (value - F.col("mean")) ** 2)
    profile = (
        counts.join(F.broadcast(means), group_keys)
        .groupBy(group_keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            (F.sum(frequency) - non_null_count).alias("missing_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.first("mean").alias("mean_value"),
            F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1)).alias("std_value"),
        )
    )
    expected_groups = from_records(
        records.sparkSession,
        [(stage, name) for stage in ("raw", "clean") for name in columns],
        "stage string, column_name string",
    )
    count_columns = ["row_count", "missing_count", "distinct_count"]
    return expected_groups.join(profile, group_keys, "left").fillna(0, count_columns)


def clinic_quality(
    exams: DataFrame, clinics: DataFrame, checks: Sequence[Check] = PLAUSIBILITY_CHECKS
) -> DataFrame:
    """Summarize duplicate, rejected, unlabelled, late and rounded examinations per clinic."""
    is_rejected = fails(checks)
    quality_flags = {
        "rejected_exams": is_rejected,
        "unlabelled_exams": F.col(LABEL).isNull(),
        "late_exams": F.expr("examined_at < received_at - INTERVAL 24 HOURS"),
        "rounded_exams": ~is_rejected
        & (F.col("ap_hi") % 10 == 0)
        & (F.col("ap_lo") % 10 == 0),
    }
    clinic_stats = (
        exams.withColumns(quality_flags)
        .groupBy("id", "clinic_id", *quality_flags)
        .agg(F.count("*").alias("copies"))
        .groupBy("clinic_id")
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.count("*").alias("exam_count"),
            *[F.count_if(name).alias(name) for name in quality_flags],
        )
        .withColumn("rejected_pct", percent("rejected_exams", "exam_count"))
    )
    return with_clinic_name(clinic_stats, clinics)


def with_clinic_name(clinic_stats: DataFrame, clinics: DataFrame) -> DataFrame:
    """Add ``clinic_name`` after ``clinic_id`` in per-clinic totals; null for unknown clinics."""
    other_columns = [name for name in clinic_stats.columns if name != "clinic_id"]
    joined_df = clinic_stats.join(
        clinics.select("clinic_id", "clinic_name"), "clinic_id", "left"
    )
    return joined_df.select("clinic_id", "clinic_name", *other_columns)
