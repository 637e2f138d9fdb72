"""Tests for random forests trained from aggregated counts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cohortrisk.models.selection import cross_validate_forest
from cohortrisk.schemas import FEATURES
from tests.executed import bytes_read_by_stage


def make_noisy_examples(spark, count: int):
    """Generate features of cardinality 2 to 79 and a noisy label that depends on ap_hi and bmi."""
    features = [
        F.floor(F.rand(index * 10) * (2 + 7 * index)).alias(name)
        for index, name in enumerate(FEATURES)
    ]
    label = F.expr("int(rand(999) < ap_hi / 46 + bmi / 158)")
    return (
        spark.range(0, count, 1, 2).select("id", *features).withColumn("cardio", label)
    )


def test_cross_validation_does_not_materialize_weights_per_row_and_tree(spark):
    with bytes_read_by_stage(spark) as bytes_read:
        cross_validate_forest(
            make_noisy_examples(spark, 20_000), tree_counts=[100], depths=[1]
        )
    assert max(bytes_read) < 100 * 20_000
