"""Split a stored table into batches by arrival time to backfill incremental jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_BATCHES = 3


def build_arrival_filters(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[Column]:
    """Build filters for contiguous ``received_at`` ranges with roughly equal row counts.

    The first and last ranges are open-ended, so the filters cover every timestamp.
    """
    if num_batches < 1:
        raise ValueError("There must be at least one batch")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(
        F.percentile_approx("received_at", fractions, 100).cast("array<string>")
    )
    bounds = [
        F.lit(timestamp).cast("timestamp_ntz")
        for timestamp in (quantiles.first()[0] or [])[:-1]
    ]
    lower_filters = [F.lit(True), *(F.col("received_at") > bound for bound in bounds)]
    upper_filters = [*(F.col("received_at") <= bound for bound in bounds), F.lit(True)]
    return [
        lower & upper for lower, upper in zip(lower_filters, upper_filters, strict=True)
    ]


def split_by_arrival(
    df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into batches by ``received_at``, earliest first."""
    return [df.where(condition) for condition in build_arrival_filters(df, num_batches)]
