"""Filter examination records by plausibility checks and derive the subsets used for analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.bands import FACTOR_LABELS, age_band, bmi_band, pressure_band
from cohortrisk.functions.checks import (
    PLAUSIBILITY_CHECKS,
    Check,
    fails,
    failed_check_names,
    passes,
)
from cohortrisk.functions.columns import all_not_null, lookup
from cohortrisk.functions.measures import age_years, bmi
from cohortrisk.schemas import FEATURES, LABEL


def clean(
    records: DataFrame,
    checks: Sequence[Check] = PLAUSIBILITY_CHECKS,
    drop_columns: Sequence[str] = ("age",),
) -> DataFrame:
    """Keep records that pass the checks, add ``age_years`` and ``bmi``, and drop ``drop_columns``.

    No other validation is applied: duplicates, unknown codes, implausible ages and nulls in
    unchecked columns are all retained.
    """
    derived_columns = {"age_years": age_years(), "bmi": bmi()}
    return (
        records.where(passes(checks)).withColumns(derived_columns).drop(*drop_columns)
    )


def get_rejected_records(
    records: DataFrame, checks: Sequence[Check] = PLAUSIBILITY_CHECKS
) -> DataFrame:
    """Return the records that ``clean`` rejects, with their failed checks in ``reasons``."""
    return records.where(fails(checks)).withColumn(
        "reasons", failed_check_names(checks)
    )


def cleaning_totals(checks: Sequence[Check] = PLAUSIBILITY_CHECKS) -> list[Column]:
    """Return aggregates over raw records that count the rows before and after cleaning."""
    return [
        F.count("*").alias("raw_rows"),
        F.count_if(passes(checks)).alias("clean_rows"),
    ]


def is_labelled() -> Column:
    """Return a predicate for records with a valid disease label (0 or 1)."""
    return F.col(LABEL).isin(0, 1)


def is_complete() -> Column:
    """Return a predicate for cleaned records with no null model features."""
    return all_not_null(FEATURES)


def select_labelled_examples(cleaned: DataFrame) -> DataFrame:
    """Return the labelled, complete records usable for model training and evaluation."""
    return cleaned.where(is_labelled() & is_complete())


def with_bands(cleaned: DataFrame) -> DataFrame:
    """Add ``age_group``, ``bmi_category`` and ``bp_category``."""
    return cleaned.withColumns(
        {
            "age_group": age_band(),
            "bmi_category": bmi_band(),
            "bp_category": pressure_band(),
        }
    )


def with_labels(cleaned: DataFrame) -> DataFrame:
    """Add ``<factor>_label`` for each factor. Unknown codes map to null."""
    return cleaned.withColumns(
        {
            f"{factor}_label": lookup(factor, labels)
            for factor, labels in FACTOR_LABELS.items()
        }
    )
