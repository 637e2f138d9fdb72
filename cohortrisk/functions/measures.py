"""Measures derived from an examination record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrisk.functions.columns import as_column, round_half_up

DAYS_PER_YEAR = 365.25


def age_years(days: Column | str = "age") -> Column:
    """Convert age in days to the nearest year (39.5 rounds to 40), or null on integer overflow."""
    return round_half_up(as_column(days) / DAYS_PER_YEAR, 0).try_cast("int")


def bmi(
    weight: Column | str = "weight",
    height: Column | str = "height",
    scale: int | None = 2,
) -> Column:
    """Compute body mass index from weight (kg) and height (cm), or null if height is zero.

    Cleaned records store BMI rounded to ``scale`` decimal places. Form scoring and advice use
    ``scale=None``, so 64 kg at 160 cm is 25.0 in a report but just under 25 on a form.
    """
    height_m = as_column(height) / 100
    raw_bmi = F.try_divide(as_column(weight), height_m * height_m)
    return raw_bmi if scale is None else round_half_up(raw_bmi, scale)
