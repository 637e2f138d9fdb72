"""Probability calibration diagnostics and isotonic recalibration of model scores."""

import numpy as np
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.schemas import LABEL
from cohortrisk.sources.tables import from_records

SCORE_COUNTS_SCHEMA = "score_pct int, requests bigint, sick_count bigint"


def calibration_bins(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return mean score, observed rate and Brier score per equal-width bin; the last includes 1."""
    score = F.col("probability")
    score_bin = F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).cast("int")
    return scored_df.groupBy(score_bin.alias("score_bin")).agg(
        F.count("*").alias("exam_count"),
        F.sum(LABEL).alias("sick_count"),
        F.avg(score).alias("mean_score"),
        F.avg(LABEL).alias("observed_rate"),
        F.avg((score - F.col(LABEL)) ** 2).alias("brier_score"),
    )


def isotonic_calibration(scored_df: DataFrame) -> DataFrame:
    """Fit a non-decreasing disease rate per integer score percentage using isotonic regression.

    The fit needs only the aggregated counts per percentage, which are at most 101 rows.
    """
    spark = scored_df.sparkSession
    score_pct = F.floor(F.col("probability") * 100).cast("int").alias("score_pct")
    counts = sorted(
        scored_df.groupBy(score_pct).agg(F.count("*"), F.sum(LABEL)).collect()
    )
    calibrated_rows = []
    if counts:
        train_df = from_records(spark, counts, SCORE_COUNTS_SCHEMA).selectExpr(
            "double(score_pct) AS features",
            "sick_count / requests AS label",
            "requests",
        )
        model = IsotonicRegression(weightCol="requests").fit(train_df)
        knots = model.boundaries.toArray(), model.predictions.toArray()
        calibrated_rows = [
            (*row, float(np.interp(row.score_pct, *knots))) for row in counts
        ]
    return from_records(
        spark, calibrated_rows, f"{SCORE_COUNTS_SCHEMA}, calibrated_rate double"
    )
