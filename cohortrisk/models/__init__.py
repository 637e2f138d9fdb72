"""Training, persistence and scoring of disease risk models."""

from typing import Protocol

from pyspark.sql import Column, DataFrame


class RiskModel(Protocol):
    """Interface for models that predict disease probability from the feature columns."""

    def score(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Add a ``probability`` column, null if a feature is missing or ``where`` is not true."""


class ModelNotFoundError(LookupError):
    """Raised when the requested model is not found in storage."""
