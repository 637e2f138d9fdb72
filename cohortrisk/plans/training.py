"""Model training queries. Fits have no single expected result, so tests use holdout data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.functions.advice import ALL_CLEAR, predicted_class
from cohortrisk.jobs import CLEANED_TABLE, MODEL_FOLDER
from cohortrisk.jobs.training import Selection, deploy, fit_with_holdout, retrain, train
from cohortrisk.models.classifiers import FittedModel, arrange
from cohortrisk.models.registry import ModelRegistry
from cohortrisk.models.selection import compare_on_holdout, cross_validate_forest
from cohortrisk.models.stored_forest import load_forest
from cohortrisk.operators.assessment import with_answer
from cohortrisk.operators.evaluation import score_models_wide
from cohortrisk.operators.explanation import rank_importances
from cohortrisk.operators.splits import side, with_split_sizes
from cohortrisk.plans.inputs import (
    load_cleaned_exams,
    load_diagnosed_requests,
    load_distinct_requests,
    load_exam_examples,
    load_served_forest,
    write_cleaned_exams,
)
from cohortrisk.schemas import CLEANED_COLUMNS, LABEL
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.sources.tables import replace_table, table_path


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split cleaned exams about 80/20 by id, reproducibly on any cluster, and add split sizes."""
    exams = load_cleaned_exams(spark, data_dir).select(
        "id", LABEL, side().alias("split")
    )
    return with_split_sizes(exams)


def train_risk_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each example's split and score with the holdout metrics."""
    output_dir = new_scratch_path(spark, "training")
    cleaned_path = write_cleaned_exams(spark, data_dir, output_dir, "id")
    result = train(spark, cleaned_path, f"{output_dir}/{MODEL_FOLDER}")
    return result.holdout.model.in_bulk.score(result.holdout.rows).select(
        "id",
        LABEL,
        "split",
        "probability",
        predicted_class().alias("prediction"),
        F.lit(result.accuracy_pct).cast("double").alias("accuracy_pct"),
        F.lit(result.auc_pct).cast("double").alias("auc_pct"),
    )


def train_on_table_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on features inferred from the table, adding pulse pressure and excluding lab values."""
    output_dir = new_scratch_path(spark, "training")
    pulse_pressure = (F.col("ap_hi") - F.col("ap_lo")).alias("pulse_pressure")
    exams = load_cleaned_exams(spark, data_dir).select(
        "id", *CLEANED_COLUMNS, pulse_pressure
    )
    replace_table(exams, output_dir, CLEANED_TABLE)
    paths = table_path(output_dir, CLEANED_TABLE), f"{output_dir}/{MODEL_FOLDER}"
    selection = Selection(
        features=None, exclude=("id", "cholesterol", "gluc"), split_key="id"
    )
    result = train(spark, *paths, selection=selection)
    return result.holdout.model.in_bulk.score(result.holdout.rows).select(
        "id",
        LABEL,
        "split",
        "probability",
        F.lit(result.holdout.model.features).alias("feature_names"),
        F.lit(result.auc_pct).cast("double").alias("auc_pct"),
    )


def trained_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the current exams and rank its features by importance."""
    return rank_importances(_fit_forest(spark, data_dir).importances(spark))


def train_save_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the forest, then assess all valid requests with the reloaded model."""
    model_path = new_scratch_path(spark, MODEL_FOLDER)
    model = _fit_forest(spark, data_dir)
    model.save(spark, model_path)
    pre_save_scores = model.in_bulk.score(
        arrange(load_distinct_requests(spark, data_dir))
    )
    pre_save_scores = pre_save_scores.withColumn(
        "before_save_pct", F.col("probability") * 100
    ).drop("probability")
    return with_answer(
        FittedModel.load(spark, model_path).score(pre_save_scores)
    ).select(
        "request_id",
        "probability_pct",
        "before_save_pct",
        "verdict",
        F.array_remove("advice", ALL_CLEAR.code).alias("rule_advice"),
        F.array_contains("advice", ALL_CLEAR.code).alias("all_clear"),
    )


def deploy_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest, deploy it as a tree table, and score all valid requests with both models."""
    output_dir = new_scratch_path(spark, "deployment")
    model = _fit_forest(spark, data_dir)
    model_path = f"{output_dir}/{MODEL_FOLDER}"
    model.save(spark, model_path)
    models = {
        "trained": model,
        "deployed": load_forest(deploy(spark, model_path, output_dir)),
    }
    scored = score_models_wide(models, arrange(load_distinct_requests(spark, data_dir)))
    pct_columns = [(F.col(name) * 100).alias(f"{name}_pct") for name in models]
    return scored.select("request_id", *pct_columns)


def tune_forest(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tune the forest's tree count and depth by cross-validation, and save the best model."""
    cv_result = cross_validate_forest(
        load_exam_examples(spark, data_dir).dropDuplicates(["id"])
    )
    cv_result.model.save(spark, model_path or new_scratch_path(spark, MODEL_FOLDER))
    return cv_result.trials


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with logistic regression and boosted trees on the same holdout set."""
    return compare_on_holdout(
        load_exam_examples(spark, data_dir).dropDuplicates(["id"])
    )


def retrain_with_outcomes(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Retrain with diagnosed requests; promote the new model only if it beats the served one."""
    return retrain(
        load_cleaned_exams(spark, data_dir),
        load_diagnosed_requests(spark, data_dir),
        load_served_forest(spark, data_dir),
        ModelRegistry(spark, registry_path or new_scratch_path(spark, "registry")),
    )


def _fit_forest(spark: SparkSession, data_dir: str) -> FittedModel:
    return fit_with_holdout(
        load_cleaned_exams(spark, data_dir).select(*CLEANED_COLUMNS)
    ).model
