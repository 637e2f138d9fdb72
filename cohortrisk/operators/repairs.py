"""Detect data entry errors that clinics can correct: duplicate visits and mistyped measurements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.checks import PLAUSIBILITY_CHECKS, Check, fails, passes
from cohortrisk.functions.columns import all_not_null
from cohortrisk.schemas import VISIT_COLUMNS

MEASUREMENTS = ("height", "weight", "ap_hi", "ap_lo")

# Common data entry errors, mapped to the SQL expressions that correct them.
ENTRY_ERROR_FIXES = {
    "pressures_swapped": {"ap_hi": "ap_lo", "ap_lo": "ap_hi"},
    "systolic_negative": {"ap_hi": "try_subtract(0, ap_hi)"},
    "systolic_missing_digit": {"ap_hi": "try_multiply(ap_hi, 10)"},
    "systolic_extra_digit": {"ap_hi": "int(ap_hi div 10)"},
    "systolic_holds_both": {
        "ap_hi": "if(ap_hi % 100 = ap_lo, int(ap_hi div 100), NULL)"
    },
    "diastolic_missing_digit": {"ap_lo": "try_multiply(ap_lo, 10)"},
    "diastolic_extra_digit": {"ap_lo": "int(ap_lo div 10)"},
    "pressures_in_cmhg": {
        "ap_hi": "try_multiply(ap_hi, 10)",
        "ap_lo": "try_multiply(ap_lo, 10)",
    },
    "height_in_millimetres": {"height": "int(height div 10)"},
    "height_missing_metre": {"height": "if(height >= 30, try_add(height, 100), NULL)"},
    "weight_in_grams": {"weight": "weight / 1000"},
    "weight_missing_point": {"weight": "weight / 10"},
    "inches_and_pounds": {
        "height": "try_cast((bigint(height) * 254 + 50) div 100 AS int)",
        "weight": "weight * 0.45359237D",
    },
}


def find_duplicate_visits(exams: DataFrame) -> DataFrame:
    """Return one row per visit entered under multiple IDs, with its minimum and maximum ID.

    Entries are duplicates if patient, clinic, timestamp and all values match. Entries without a
    patient ID or timestamp cannot be matched and are excluded.
    """
    visit_keys = [name for name in VISIT_COLUMNS if name != "id"]
    exam_day = F.to_date("examined_at").alias("exam_day")
    return (
        exams.where(all_not_null(["patient_id", "examined_at"]))
        .groupBy(visit_keys)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct("id").alias("entries"),
        )
        .where(F.col("entries") > 1)
        .select("first_id", "last_id", "entries", "patient_id", "clinic_id", exam_day)
    )


def suggest_repairs(
    exams: DataFrame,
    fixes: Mapping[str, Mapping[str, str]] = ENTRY_ERROR_FIXES,
    checks: Sequence[Check] = PLAUSIBILITY_CHECKS,
) -> DataFrame:
    """Return corrected values for each rejected examination and fix that makes it pass the checks.

    ``mistake`` names the suspected error. Suggestions are never applied automatically; the clinic
    must confirm them by submitting a correction.
    """
    candidates = [
        F.struct(
            F.lit(error_name).alias("mistake"),
            *[F.expr(fix_exprs.get(name, name)).alias(name) for name in MEASUREMENTS],
        )
        for error_name, fix_exprs in fixes.items()
    ]
    other_columns = [name for name in exams.columns if name not in MEASUREMENTS]
    return (
        exams.where(fails(checks))
        .select(*other_columns, F.inline(F.array(*candidates)))
        .where(passes(checks))
        .select("id", "clinic_id", "mistake", *MEASUREMENTS)
        .distinct()
    )
