"""Submitted assessment forms: defaults, validation, features and follow-up diagnoses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.checks import (
    FORM_CHECKS,
    Check,
    fails,
    failed_check_names,
    passes,
)
from cohortrisk.functions.columns import names_where
from cohortrisk.functions.measures import bmi
from cohortrisk.operators.cleaning import is_labelled
from cohortrisk.operators.latest import latest_per_key
from cohortrisk.schemas import FEATURES, FLAGS, LABEL

# Values pre-populated in the assessment form.
FORM_DEFAULTS = {
    "age_years": 50,
    "gender": 1,
    "height": 165,
    "weight": 65.0,
    "ap_hi": 120,
    "ap_lo": 80,
    "cholesterol": 1,
    "gluc": 1,
    "smoke": False,
    "alco": False,
    "active": True,
}


def fill_defaults(
    requests: DataFrame, defaults: Mapping[str, object] = FORM_DEFAULTS
) -> DataFrame:
    """Fill null fields with defaults and list their names in ``filled_fields``.

    This imputes measurements that were never taken, so the library never applies it implicitly.
    """
    filled_fields = names_where({name: F.col(name).isNull() for name in defaults})
    filled_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()
    }
    return requests.withColumn("filled_fields", filled_fields).withColumns(filled_cols)


def validate(requests: DataFrame, checks: Sequence[Check] = FORM_CHECKS) -> DataFrame:
    """Add a ``valid`` flag and a ``violations`` array without dropping any requests."""
    return requests.withColumns(
        {"valid": ~fails(checks), "violations": failed_check_names(checks)}
    )


def with_features(requests: DataFrame) -> DataFrame:
    """Cast flags to 0 or 1 and add an unrounded ``bmi`` to match the cleaned record columns."""
    flag_cols = {name: F.col(name).cast("int") for name in FLAGS}
    return requests.withColumns({**flag_cols, "bmi": bmi(scale=None)})


def get_valid_requests(
    requests: DataFrame, checks: Sequence[Check] = FORM_CHECKS
) -> DataFrame:
    """Return valid requests with their features, including duplicates."""
    return with_features(requests.where(passes(checks)))


def get_distinct_valid_requests(requests: DataFrame) -> DataFrame:
    """Return valid requests with their features, deduplicated by ``request_id``."""
    return get_valid_requests(requests).dropDuplicates(["request_id"])


def feature_array() -> Column:
    """Return the features as an array of doubles in model input order."""
    return F.array(*[F.col(name).cast("double") for name in FEATURES])


def with_diagnosis(
    requests: DataFrame, outcomes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Label each distinct request with its latest conclusive follow-up diagnosis.

    ``how="left"`` keeps requests without a diagnosis. Outcomes are deduplicated by ``request_id``
    first, so the join is one-to-one.
    """
    order_cols = ["confirmed_at", "outcome_id"]
    labelled_outcomes = outcomes.where(is_labelled()).select(
        "request_id", *order_cols, LABEL
    )
    diagnoses = latest_per_key(labelled_outcomes, ["request_id"], order_cols).drop(
        *order_cols
    )
    return requests.join(diagnoses, "request_id", how)
