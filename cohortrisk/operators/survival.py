"""Kaplan-Meier estimates of disease-free survival for patients who are healthy at baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.bands import pressure_band
from cohortrisk.operators.cleaning import is_labelled
from cohortrisk.operators.patients import EXAM_ORDER, filter_traceable_exams
from cohortrisk.schemas import LABEL


def build_follow_ups(cleaned: DataFrame) -> DataFrame:
    """Return each patient's baseline pressure stage, follow-up duration and outcome.

    Only patients who are healthy at their first labelled exam are included. Follow-up ends as a
    ``new_case`` at the first positive exam, or is otherwise censored at the last exam.
    Only min/max aggregates are used, so duplicates and skewed patient keys need no special handling.
    """
    first_exam = F.min(
        F.struct(*EXAM_ORDER, LABEL, pressure_band().alias("bp_category"))
    )
    onset = F.min(F.when(F.col(LABEL) == 1, F.col("examined_at")))
    duration = F.coalesce("onset", "last_seen") - F.col("first.examined_at")
    return (
        filter_traceable_exams(cleaned.where(is_labelled()))
        .groupBy("patient_id")
        .agg(
            first_exam.alias("first"),
            onset.alias("onset"),
            F.max("examined_at").alias("last_seen"),
        )
        .where(F.col("first")[LABEL] == 0)
        .select(
            "patient_id",
            "first.bp_category",
            F.extract(F.lit("DAY"), duration).alias("follow_day"),
            F.col("onset").isNotNull().alias("new_case"),
        )
    )


def compute_survival_curves(cleaned: DataFrame) -> DataFrame:
    """Compute disease-free survival by pressure stage for each day with an event or censoring."""
    stage_window = Window.partitionBy("bp_category")
    exit_count = F.col("new_cases") + F.col("censored")
    at_risk = F.sum(exit_count).over(stage_window.orderBy(F.desc("follow_day")))
    survival_prob = F.product(1 - F.col("new_cases") / F.col("followed"))
    # The windows run after aggregation, over one row per stage and day.
    return (
        build_follow_ups(cleaned)
        .groupBy("bp_category", "follow_day")
        .agg(
            F.count_if("new_case").alias("new_cases"),
            F.count_if(~F.col("new_case")).alias("censored"),
        )
        .select(
            "bp_category",
            "follow_day",
            at_risk.alias("followed"),
            "new_cases",
            "censored",
        )
        .withColumn(
            "disease_free_share", survival_prob.over(stage_window.orderBy("follow_day"))
        )
    )
