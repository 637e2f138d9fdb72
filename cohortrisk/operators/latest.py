"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` with nulls first.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless
    of skew.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max_by(F.struct(*order_by, *value_columns), F.struct(*order_by)).alias(
        "latest"
    )
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(df.columns)
