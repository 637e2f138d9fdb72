"""Longitudinal analysis of patients' examination histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.functions.bands import (
    AGE_BANDS,
    BMI_BANDS,
    PRESSURE_BANDS,
    pressure_band,
)
from cohortrisk.functions.columns import all_not_null, elapsed_days, round_half_up
from cohortrisk.models import RiskModel
from cohortrisk.operators.cleaning import is_complete, with_bands
from cohortrisk.operators.latest import latest_per_key
from cohortrisk.operators.ordered import with_previous
from cohortrisk.schemas import FACTORS, FEATURES, LABEL

EXAM_ORDER = ("examined_at", "id")


def filter_traceable_exams(cleaned: DataFrame) -> DataFrame:
    """Return the examinations that have both a patient ID and a timestamp."""
    return cleaned.where(all_not_null(["patient_id", "examined_at"]))


def latest_exams(cleaned: DataFrame) -> DataFrame:
    """Return the latest examination per non-null patient ID. Null timestamps sort as earliest."""
    identified = cleaned.where(F.col("patient_id").isNotNull())
    exams = identified.select("patient_id", *EXAM_ORDER, "clinic_id", *FEATURES, LABEL)
    return latest_per_key(exams, ["patient_id"], EXAM_ORDER)


def latest_categories(cleaned: DataFrame) -> DataFrame:
    """Return the bands, factors and label of each examination in ``latest_exams``.

    They are encoded as one compact array, which keeps the measurements out of the sort and shuffle.
    """
    bands = {
        "age_group": AGE_BANDS,
        "bmi_category": BMI_BANDS,
        "bp_category": PRESSURE_BANDS,
    }
    labels = {name: F.lit(list(band_labels)) for name, band_labels in bands.items()}
    band_codes = {
        name: F.array_position(labels[name], F.col(name)).cast("int") for name in bands
    }
    columns = [*bands, *FACTORS, LABEL]
    encoded_df = (
        with_bands(cleaned.where(F.col("patient_id").isNotNull()))
        .withColumns(band_codes)
        .select("patient_id", *EXAM_ORDER, F.array(*columns).alias("codes"))
    )
    return (
        latest_per_key(encoded_df, ["patient_id"], EXAM_ORDER)
        .select(
            *(F.col("codes")[index].alias(name) for index, name in enumerate(columns))
        )
        .withColumns({name: F.element_at(labels[name], F.col(name)) for name in bands})
    )


def band_transitions(cleaned: DataFrame) -> DataFrame:
    """Aggregate blood pressure band transitions between each patient's consecutive examinations."""
    visit = F.struct(
        pressure_band().alias("band"), F.col(LABEL).alias("label"), "examined_at"
    )
    visits = filter_traceable_exams(cleaned).select(
        "patient_id", *EXAM_ORDER, visit.alias("visit")
    )
    return (
        with_previous(visits, "patient_id", EXAM_ORDER, "visit")
        .where(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.band").alias("from_band"),
            F.col("visit.band").alias("to_band"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("patient_id").alias("patients"),
            F.count_if(F.expr("previous.label = 0 AND visit.label = 1")).alias(
                "new_cases"
            ),
            F.avg(elapsed_days("previous.examined_at", "examined_at")).alias(
                "mean_days"
            ),
        )
    )


def with_last_exam(requests: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``last_exam``: the latest complete examination as of submission.

    This as-of join unions requests and examinations into one timeline per patient. It needs a
    single shuffle and avoids a many-to-many join of a patient's requests and examinations.
    """
    request = F.struct("request_id", "submitted_at", *FEATURES)
    exam_events = filter_traceable_exams(cleaned.where(is_complete())).select(
        "patient_id",
        F.col("examined_at").alias("moment"),
        F.lit(False).alias("is_request"),
        "id",
        F.struct(*EXAM_ORDER, *FEATURES).alias("exam"),
    )
    request_events = requests.select(
        "patient_id",
        F.col("submitted_at").alias("moment"),
        F.lit(True).alias("is_request"),
        F.col("request_id").alias("id"),
        request.alias("request"),
    )
    has_patient_id = F.col("patient_id").isNotNull()
    timeline = exam_events.unionByName(
        request_events.where(has_patient_id), allowMissingColumns=True
    )
    identified_requests = (
        with_previous(timeline, "patient_id", ["moment", "is_request", "id"], "exam")
        .where("is_request")
        .select("request.*", F.col("previous").alias("last_exam"))
    )
    anonymous_requests = (
        request_events.where(~has_patient_id).select("request.*").distinct()
    )
    return identified_requests.unionByName(anonymous_requests, allowMissingColumns=True)


def risk_changes(
    model: RiskModel, requests: DataFrame, cleaned: DataFrame
) -> DataFrame:
    """Compare each valid request's risk score with the score at the patient's last examination."""
    time_since_exam = F.col("submitted_at") - F.col("last_exam.examined_at")
    last_exams = model.score(with_last_exam(requests, cleaned)).select(
        "request_id",
        (F.col("probability") * 100).alias("request_pct"),
        F.extract(F.lit("DAY"), time_since_exam).alias("days_since"),
        (F.col("ap_hi") - F.col("last_exam.ap_hi")).alias("ap_hi_change"),
        "last_exam.*",
    )
    return model.score(last_exams).select(
        "request_id",
        "request_pct",
        F.col("id").alias("exam_id"),
        (F.col("probability") * 100).alias("exam_pct"),
        "days_since",
        "ap_hi_change",
    )


def outreach_list(
    model: RiskModel, cleaned: DataFrame, max_per_clinic: int = 10
) -> DataFrame:
    """Return each clinic's highest-risk patients whose latest examination found no disease."""
    candidates = latest_exams(cleaned).where((F.col(LABEL) == 0) & is_complete())
    score = round_half_up(F.col("probability"), 9)
    # Spark also applies the rank limit before the shuffle, so each task shuffles at most
    # max_per_clinic candidates for even the largest clinic.
    risk_window = Window.partitionBy("clinic_id").orderBy(score.desc(), "patient_id")
    return (
        model.score(candidates)
        .select(
            "clinic_id",
            F.row_number().over(risk_window).alias("call_order"),
            "patient_id",
            F.col("id").alias("exam_id"),
            (F.col("probability") * 100).alias("probability_pct"),
        )
        .where(F.col("call_order") <= max_per_clinic)
    )
