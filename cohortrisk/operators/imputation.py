"""Impute features that are still null after cleaning, so that every record can be scored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.columns import all_not_null, names_where
from cohortrisk.operators.ordered import with_previous_values
from cohortrisk.operators.patients import EXAM_ORDER, filter_traceable_exams
from cohortrisk.schemas import CLEANED_COLUMNS, FACTORS
from cohortrisk.sources.scratch import materialize

# Features not covered by any plausibility check, which may therefore be null.
IMPUTABLE_FEATURES = (*FACTORS, "age_years")


def impute_features(cleaned: DataFrame) -> DataFrame:
    """Deduplicate cleaned records and impute null features from patient history or the cohort.

    Nulls are forward-filled from the patient's earlier examinations, falling back to the cohort
    median or mode. Imputed values are never used as sources. ``from_history`` and ``from_cohort``
    list the features imputed by each method.
    """
    exams = cleaned.select("patient_id", *EXAM_ORDER, *CLEANED_COLUMNS)
    untraceable = exams.where(~all_not_null(["patient_id", "examined_at"])).distinct()
    history_df = with_previous_values(
        filter_traceable_exams(exams), "patient_id", EXAM_ORDER, IMPUTABLE_FEATURES
    )
    records = history_df.unionByName(untraceable, allowMissingColumns=True)
    records = materialize(
        records.select("id", *CLEANED_COLUMNS, "previous"), "histories"
    )
    fill_values = compute_fill_values(records)
    previous = F.col("previous")
    from_history = {
        name: F.col(name).isNull() & previous[name].isNotNull()
        for name in IMPUTABLE_FEATURES
    }
    forward_filled = {
        name: F.coalesce(name, previous[name]) for name in IMPUTABLE_FEATURES
    }
    from_cohort = {
        name: forward_filled[name].isNull() & F.lit(name in fill_values)
        for name in IMPUTABLE_FEATURES
    }
    imputed = {
        name: F.coalesce(forward_filled[name], F.lit(fill_values.get(name)))
        for name in IMPUTABLE_FEATURES
    }
    sources = {
        "from_history": names_where(from_history),
        "from_cohort": names_where(from_cohort),
    }
    return records.withColumns(imputed | sources).drop("previous")


def compute_fill_values(records: DataFrame) -> dict[str, int]:
    """Return the lower median of age and the mode of each factor, breaking ties by smallest code.

    Features with no non-null values are omitted.
    """
    counts = records.unpivot([], list(IMPUTABLE_FEATURES), "feature", "value").dropna()
    counts = counts.groupBy("feature", "value").count()
    window = Window.partitionBy("feature")
    reaches_median = 2 * F.sum("count").over(window.orderBy("value")) >= F.sum(
        "count"
    ).over(window)
    median = F.min(F.when(F.col("passes_half"), F.col("value")))
    mode = F.min_by("value", F.struct(-F.col("count"), "value"))
    fill_value = F.when(F.col("feature") == "age_years", median).otherwise(mode)
    counts = counts.withColumn("passes_half", reaches_median)
    return dict(counts.groupBy("feature").agg(fill_value).collect())
