"""Poisson bootstrap confidence intervals for accuracy and ROC AUC.

Sampling with replacement selects each row approximately Poisson(1) times, so ``n`` rows with the
same score and label are selected Poisson(``n``) times in total. Resampling these aggregated counts
produces all resamples from a single pass over the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.operators.metrics import (
    CONFUSION,
    COUNTS,
    combine_stretches,
    tally_scores,
)
from cohortrisk.operators.splits import SEED
from cohortrisk.runtime import pickle_module_by_value, get_task_count

METRICS = ("accuracy_pct", "auc_pct")
DRAWS_PER_BATCH = 1_000_000
SEGMENT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in ("resample", "stretch", *COUNTS)),
        "pairs_within double",
    ]
)

pickle_module_by_value(__name__)


def metric_intervals(
    scored_df: DataFrame,
    num_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each metric's point ``estimate`` and percentile bootstrap confidence interval.

    Resamples in which a metric is undefined are skipped. Results are deterministic for the same
    data and seed, regardless of partitioning or row order.
    """

    def resample(score_counts: pa.Table) -> pa.Table:
        return _resample_segment(score_counts, num_resamples, seed)

    segment_totals = (
        tally_scores(scored_df)
        .where(F.col("tick").isNotNull())
        .repartition(get_task_count(scored_df.sparkSession), "stretch")
        .groupBy("stretch")
        .applyInArrow(resample, SEGMENT_SCHEMA)
    )
    is_original = F.col("resample") == 0
    tail_prob = (1 - confidence_level) / 2
    intervals = [
        F.struct(
            F.lit(name).alias("metric"),
            F.max(F.when(is_original, F.col(name))).alias("estimate"),
            F.percentile(F.when(~is_original, F.col(name)), tail_prob).alias(
                "interval_low"
            ),
            F.percentile(F.when(~is_original, F.col(name)), 1 - tail_prob).alias(
                "interval_high"
            ),
        )
        for name in METRICS
    ]
    resample_metrics = combine_stretches(segment_totals, ["resample"])
    return resample_metrics.agg(F.array(*intervals).alias("intervals")).select(
        F.inline("intervals")
    )


def _resample_segment(
    score_counts: pa.Table, num_resamples: int, seed: int
) -> pa.Table:
    """Compute one score segment's totals for each resample. Resample 0 is the original data."""
    score_counts = score_counts.sort_by("tick")
    segment_id = score_counts["stretch"][0].as_py()
    observed = np.stack([score_counts[name].to_numpy() for name in CONFUSION])
    rng = np.random.default_rng([seed, segment_id])
    batch_size = max(1, DRAWS_PER_BATCH // observed.size)
    batch_totals = [_totals(observed[None])]
    for start in range(0, num_resamples, batch_size):
        shape = (min(batch_size, num_resamples - start), *observed.shape)
        batch_totals.append(_totals(rng.poisson(observed, shape)))
    confusion, concordant_pairs = (
        np.concatenate(chunks) for chunks in zip(*batch_totals)
    )
    return pa.table(
        {
            "resample": np.arange(num_resamples + 1),
            "stretch": np.full(num_resamples + 1, segment_id),
            "rows": confusion.sum(axis=1),
            **dict(zip(CONFUSION, confusion.T)),
            "pairs_within": concordant_pairs,
        }
    )


def _totals(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return confusion totals and concordant pairs from a (resample, cell, score) count array."""
    true_pos, false_pos, true_neg, false_neg = counts.swapaxes(0, 1)
    positives = true_pos + false_neg
    negatives = true_neg + false_pos
    return counts.sum(axis=2), (
        positives * (negatives.cumsum(axis=1) - negatives / 2)
    ).sum(axis=1)
