"""Row-level data quality checks for examination plausibility and form validation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortrisk.functions.columns import names_where


@dataclass(frozen=True)
class Check:
    """A named SQL predicate that each row must satisfy. A null result counts as a failure."""

    name: str
    columns: tuple[str, ...]
    condition: str

    def fails(self) -> Column:
        return F.expr(f"({self.condition}) IS NOT TRUE")


def in_range(column: str, low: float, high: float, name: str | None = None) -> Check:
    """Build a check that ``column`` is between ``low`` and ``high``, inclusive."""
    return Check(
        name or column, (column,), f"`{column}` >= {low} AND `{column}` <= {high}"
    )


def exceeds(column: str, other: str, name: str) -> Check:
    """Build a check that ``column`` is strictly greater than ``other`` and is not NaN."""
    return Check(
        name, (column, other), f"`{column}` > `{other}` AND NOT isnan(`{column}`)"
    )


def is_not_null(column: str) -> Check:
    """Build a check that ``column`` is not null."""
    return Check(column, (column,), f"`{column}` IS NOT NULL")


def passes(checks: Sequence[Check]) -> Column:
    """Return a filter for rows that pass every check, in a form that allows predicate pushdown."""
    return F.expr(" AND ".join(f"({check.condition})" for check in checks) or "true")


def fails(checks: Sequence[Check]) -> Column:
    """Return true for exactly the rows that ``passes`` filters out. The result is never null."""
    return ~passes(checks).eqNullSafe(True)


def failed_check_names(checks: Sequence[Check]) -> Column:
    """Return the names of the checks that a row fails, in check order."""
    return names_where({check.name: check.fails() for check in checks})


# Plausible ranges for examination values, in mmHg, centimetres and kilograms.
PLAUSIBILITY_CHECKS = (
    in_range("ap_hi", 70, 240, name="systolic"),
    in_range("ap_lo", 50, 150, name="diastolic"),
    exceeds("ap_hi", "ap_lo", name="pressure_order"),
    in_range("height", 100, 220),
    in_range("weight", 30, 250),
)

# Assessment form validation. Looser than PLAUSIBILITY_CHECKS, and doesn't require ap_hi > ap_lo.
FORM_CHECKS = (
    in_range("age_years", 1, 120),
    in_range("gender", 1, 2),
    in_range("height", 50, 250),
    in_range("weight", 10, 200),
    in_range("ap_hi", 50, 250),
    in_range("ap_lo", 30, 150),
    in_range("cholesterol", 1, 3),
    in_range("gluc", 1, 3),
    is_not_null("smoke"),
    is_not_null("alco"),
    is_not_null("active"),
)
