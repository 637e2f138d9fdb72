"""Model selection and hyperparameter tuning on held-out data."""

from collections.abc import Mapping, Sequence
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.columns import lookup
from cohortrisk.models.classifiers import (
    FittedModel,
    boosted_trees,
    fit,
    fit_forests,
    lay_out,
    logistic_regression,
    random_forest,
)
from cohortrisk.operators.evaluation import score_models_long
from cohortrisk.operators.metrics import classifier_metrics
from cohortrisk.operators.splits import fold, side
from cohortrisk.runtime import run_concurrently
from cohortrisk.schemas import LABEL
from cohortrisk.sources.scratch import materialize
from cohortrisk.sources.tables import from_records

TRIALS_SCHEMA = (
    "num_trees int, max_depth int, fold int, exam_count bigint, fold_rows bigint, auc double, "
    "mean_auc double, chosen boolean"
)


class CrossValidationResult(NamedTuple):
    """One trial row per parameter combination and fold, and the best model refitted on all rows."""

    trials: DataFrame
    model: FittedModel


def cross_validate_forest(
    examples: DataFrame,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 10),
    num_folds: int = 3,
    parallelism: int = 4,
) -> CrossValidationResult:
    """Select the forest with the highest mean ROC AUC. Ties prefer fewer, then shallower trees.

    AUC is undefined for a fold that is missing a class, so that fold is excluded from the mean.
    """
    spark = examples.sparkSession
    df = lay_out(examples.withColumn("fold", fold(num_folds)), "fold")
    fold_sizes = dict.fromkeys(range(1, num_folds + 1), 0) | dict(
        df.groupBy("fold").count().collect()
    )
    total_rows = sum(fold_sizes.values())
    param_grid = sorted(product(tree_counts, depths))

    def evaluate_fold(fold_no: int) -> dict[str, float | None]:
        if fold_sizes[fold_no] in (0, total_rows):
            return {}
        is_held_out = F.col("fold") == fold_no
        fitted_models = fit_forests(param_grid, df.where(~is_held_out))
        models = {
            str(params): model.in_bulk
            for params, model in zip(param_grid, fitted_models, strict=True)
        }
        scored_df = score_models_long(models, df.where(is_held_out))
        metrics = classifier_metrics(scored_df, ["model_name"])
        return dict(metrics.select("model_name", F.col("auc_pct") / 100).collect())

    fold_results = dict(
        zip(
            fold_sizes,
            run_concurrently(spark, evaluate_fold, fold_sizes, parallelism),
            strict=True,
        )
    )
    aucs = {
        (params, fold_no): fold_results[fold_no].get(str(params))
        for params, fold_no in product(param_grid, fold_sizes)
    }
    mean_aucs = {
        params: _mean([aucs[params, fold_no] for fold_no in fold_sizes])
        for params in param_grid
    }
    best_params = max(param_grid, key=lambda params: mean_aucs[params] or 0.0)
    trials = [
        (
            *params,
            fold_no,
            total_rows,
            fold_sizes[fold_no],
            auc,
            mean_aucs[params],
            params == best_params,
        )
        for (params, fold_no), auc in aucs.items()
    ]
    return CrossValidationResult(
        from_records(spark, trials, TRIALS_SCHEMA), fit(random_forest(*best_params), df)
    )


def compare_on_holdout(
    examples: DataFrame, estimators: Mapping[str, Estimator] | None = None
) -> DataFrame:
    """Fit several classifiers on the same training split, and score every example with each.

    ``test_auc_pct`` is the exact ROC AUC of the row's model on the test split.
    """
    estimators = estimators or {
        "forest": random_forest(),
        "logistic": logistic_regression(),
        "boosted": boosted_trees(),
    }
    df = lay_out(examples.withColumn("split", side()), "id", "split")
    train_df = df.where(F.col("split") == "train")
    fitted_models = run_concurrently(
        df.sparkSession, lambda estimator: fit(estimator, train_df), estimators.values()
    )
    models = {
        name: model.in_bulk
        for name, model in zip(estimators, fitted_models, strict=True)
    }
    scored_df = score_models_long(models, df)
    scored_df = materialize(
        scored_df.select("model_name", "id", LABEL, "split", "probability"), "scores"
    )
    metrics = classifier_metrics(
        scored_df.where(F.col("split") == "test"), ["model_name"]
    )
    auc_by_model = dict.fromkeys(estimators) | dict(
        metrics.select("model_name", "auc_pct").collect()
    )
    return scored_df.withColumn(
        "test_auc_pct", lookup("model_name", auc_by_model).cast("double")
    )


def _mean(values: Sequence[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
