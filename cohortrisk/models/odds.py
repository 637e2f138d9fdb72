"""Adjusted odds ratios: each feature's effect on disease odds, controlling for the others."""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.runtime import cached, spread
from cohortrisk.schemas import FEATURES, LABEL
from cohortrisk.sources.tables import from_records

log = logging.getLogger(__name__)

# Height and weight are excluded because BMI represents them.
ADJUSTED_FEATURES = tuple(name for name in FEATURES if name not in ("height", "weight"))

# While an extreme 32-bit outlier dominates the fit, an iteration can change its coefficient by as
# little as 2^-32. The tolerance is lower than that so slow progress isn't mistaken for convergence.
TOLERANCE = 1e-10


def odds_ratios(
    examples: DataFrame,
    features: Sequence[str] = ADJUSTED_FEATURES,
    max_iterations: int = 200,
) -> DataFrame:
    """Estimate each feature's per-unit odds ratio with an unregularised logistic regression.

    Duplicate rows are aggregated into one weighted row, and Newton's method converges in a few
    iterations over the result. Constant features are excluded from the fit and get a null ratio.
    ``converged`` is false if ``max_iterations`` is reached.
    """
    coefficients, iterations, converged = {}, 1, True
    with cached(spread(examples.groupBy(*features, LABEL).count())) as counts_df:
        varying_exprs = [F.min(name) < F.max(name) for name in features]
        exam_count, *varying_flags = counts_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), *varying_exprs
        ).first()
        varying_features = [
            name
            for name, is_varying in zip(features, varying_flags, strict=True)
            if is_varying
        ]
        if varying_features:
            regression = GeneralizedLinearRegression(
                family="binomial",
                labelCol=LABEL,
                weightCol="share",
                maxIter=max_iterations,
                tol=TOLERANCE,
            )
            feature_vector = array_to_vector(
                F.array(*varying_features).cast("array<double>")
            )
            # Normalise the weights: MLlib initialises from them, and large ones destabilise the fit.
            weight = (F.col("count") / exam_count).alias("share")
            model = regression.fit(
                counts_df.select(feature_vector.alias("features"), LABEL, weight)
            )
            coefficients = dict(zip(varying_features, model.coefficients, strict=True))
            iterations = model.summary.numIterations
            converged = iterations < max_iterations
    if converged:
        log.info("The logistic regression converged in %d iterations", iterations)
    else:
        log.warning(
            "The logistic regression did not converge in %d iterations", iterations
        )
    return from_records(
        examples.sparkSession,
        [
            (name, coefficients.get(name), exam_count, iterations, converged)
            for name in features
        ],
        "feature string, odds_ratio double, exam_count bigint, iterations int, converged boolean",
    ).withColumn("odds_ratio", F.exp("odds_ratio"))
