"""Compare models and evaluate their performance by subgroup and over time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.advice import verdict
from cohortrisk.functions.columns import truncate_to_month
from cohortrisk.models import RiskModel
from cohortrisk.models.stored_forest import IndexedForest
from cohortrisk.operators.cleaning import with_bands
from cohortrisk.operators.metrics import CONFUSION, classifier_metrics, thinned_auc
from cohortrisk.operators.requests import with_diagnosis
from cohortrisk.schemas import LABEL
from cohortrisk.sources.tables import from_records


def score_models_wide(models: Mapping[str, RiskModel], df: DataFrame) -> DataFrame:
    """Add a probability column per model, named by its key, using at most one Python call."""
    forest_columns = {}
    for column, model in models.items():
        if isinstance(model, IndexedForest):
            forest_columns[column] = model.probability()
        else:
            df = model.score(df).withColumnRenamed("probability", column)
    return df.withColumns(forest_columns)


def score_models_long(models: Mapping[str, RiskModel], df: DataFrame) -> DataFrame:
    """Return each row once per model, with ``model_name`` and ``probability``, in a single scan."""
    columns = {name: f"probability_{index}" for index, name in enumerate(models)}
    wide_df = score_models_wide(
        {columns[name]: model for name, model in models.items()}, df
    )
    scores = [
        F.struct(F.lit(name).alias("model_name"), F.col(column).alias("probability"))
        for name, column in columns.items()
    ]
    return wide_df.select(*df.columns, F.inline(F.array(*scores)))


def model_metrics(models: Mapping[str, RiskModel], examples: DataFrame) -> DataFrame:
    """Compute confusion matrix counts, accuracy and exact ROC AUC for each model."""
    metrics = classifier_metrics(score_models_long(models, examples), ["model_name"])
    selected_metrics = metrics.select(
        "model_name", *CONFUSION, "accuracy_pct", "auc_pct"
    )
    return _fill_missing_models(models, selected_metrics, list(CONFUSION))


def downsampled_model_auc(
    models: Mapping[str, RiskModel], examples: DataFrame
) -> DataFrame:
    """Compute class counts and the AUC of a downsampled ROC curve for each model."""
    auc_df = thinned_auc(score_models_long(models, examples), ["model_name"])
    return _fill_missing_models(models, auc_df, ["sick_count", "healthy_count"])


def subgroup_metrics(
    scored: DataFrame, dimensions: Sequence[str] = ("gender", "age_group", "clinic_id")
) -> DataFrame:
    """Compute accuracy, sensitivity and exact ROC AUC for each value of each dimension."""
    subgroups = [F.col(name).cast("string").alias(name) for name in dimensions]
    long_df = with_bands(scored).unpivot(
        ["probability", LABEL], subgroups, "dimension", "subgroup"
    )
    metrics = classifier_metrics(long_df, ["dimension", "subgroup"])
    return metrics.withColumnRenamed("rows", "exam_count").drop(*CONFUSION)


def verdict_changes(
    previous: RiskModel, current: RiskModel, requests: DataFrame
) -> DataFrame:
    """Cross-tabulate two models' verdicts on the same requests by blood pressure category."""
    scored = score_models_wide({"previous": previous, "current": current}, requests)
    verdicts = [
        verdict(name).alias(f"{name}_verdict") for name in ("previous", "current")
    ]
    return (
        with_bands(scored)
        .groupBy("bp_category", *verdicts)
        .agg(
            F.count("*").alias("requests"),
            (F.avg("previous") * 100).alias("mean_previous_pct"),
            (F.avg("current") * 100).alias("mean_current_pct"),
            (F.max(F.abs(F.col("current") - F.col("previous"))) * 100).alias(
                "largest_shift_pct"
            ),
        )
    )


def monthly_metrics(
    model: RiskModel, requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count distinct requests per submission month and evaluate the model on the diagnosed ones."""
    requests_with_diagnosis = with_diagnosis(requests, outcomes, how="left")
    scored = model.score(requests_with_diagnosis, where=F.col(LABEL).isNotNull())
    scored_with_month = scored.withColumn(
        "request_month", truncate_to_month("submitted_at")
    )
    return classifier_metrics(scored_with_month, ["request_month"]).select(
        "request_month",
        F.col("rows").alias("requests"),
        sum(map(F.col, CONFUSION)).alias("diagnosed"),
        "accuracy_pct",
        "auc_pct",
    )


def _fill_missing_models(
    models: Mapping, results: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Add a row with zero counts for each model that had no rows to score."""
    names = from_records(
        results.sparkSession, [(name,) for name in models], "model_name string"
    )
    return names.join(results, "model_name", "left").fillna(0, count_columns)
