"""Streaming jobs that process incoming examinations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from cohortrisk.functions.advice import DANGEROUS_PRESSURE
from cohortrisk.functions.checks import PLAUSIBILITY_CHECKS, passes
from cohortrisk.jobs import CLEANED_TABLE
from cohortrisk.jobs.running_reports import RunningReports
from cohortrisk.operators.cleaning import clean, cleaning_totals
from cohortrisk.operators.parsing import parse_lines
from cohortrisk.operators.patients import EXAM_ORDER, filter_traceable_exams
from cohortrisk.runtime import cached
from cohortrisk.schemas import CLEANED_SCHEMA, CLEANED_COLUMNS, LABEL, RECORD_COLUMNS
from cohortrisk.sources.batch_tables import BatchTable, UpsertTable
from cohortrisk.sources.files import Journal
from cohortrisk.sources.tables import table_path
from cohortrisk.streaming.dedup import deduplicate_stream
from cohortrisk.streaming.job import StreamJob

log = logging.getLogger(__name__)


class ExamCleaningJob(StreamJob):
    """Parses raw lines and appends plausible records to the cleaned table that batch jobs read."""

    inputs = ("exam_lines",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = f"line_id bigint, file_name string, {CLEANED_SCHEMA}"
        self.cleaned = BatchTable(spark, table_path(path, CLEANED_TABLE), schema)
        self.last_written = self.cleaned
        self.counts = Journal(spark, f"{path}/counts")

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return parse_lines(lines_df).select("line_id", "file_name", *RECORD_COLUMNS)

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            totals = batch_df.agg(*cleaning_totals()).first()
            self.counts.record(f"{batch_no:08d}", **totals.asDict())
            cleaned_df = clean(batch_df).select(
                "line_id", "file_name", *CLEANED_COLUMNS
            )
            self.cleaned.append(batch_no, cleaned_df)
        log.info("Batch %d: read %d records and kept %d", batch_no, *totals)

    def result(self) -> DataFrame:
        return self.cleaned.read()


class RiskReportsJob(StreamJob):
    """Incrementally updates the nine reports from deduplicated examinations."""

    inputs = ("exams",)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.reports = RunningReports(spark, f"{path}/reports")
        self.last_written = self.reports.counts

    def prepare(self, exams_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            clean(exams_df).select("id", *CLEANED_COLUMNS), ["id"]
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.reports.add(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self.reports.read()


class DailyIntakeJob(StreamJob):
    """Counts received rows per clinic and examination date, updating the counts for late data."""

    inputs = ("exams",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = (
            "clinic_id bigint, exam_day date, raw_rows bigint, clean_rows bigint, "
            "sick_rows bigint, danger_rows bigint"
        )
        self.days = UpsertTable(
            spark, f"{path}/days", schema, ["clinic_id", "exam_day"]
        )
        self.last_written = self.days.versions

    def prepare(self, exams_df: DataFrame) -> DataFrame:
        is_plausible = passes(PLAUSIBILITY_CHECKS)
        return (
            exams_df.where(F.col("examined_at").isNotNull())
            .groupBy("clinic_id", F.to_date("examined_at").alias("exam_day"))
            .agg(
                F.count("*").alias("raw_rows"),
                F.count_if(is_plausible).alias("clean_rows"),
                F.count_if(is_plausible & (F.col(LABEL) == 1)).alias("sick_rows"),
                F.count_if(is_plausible & DANGEROUS_PRESSURE.applies()).alias(
                    "danger_rows"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.days.upsert(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self.days.read()


class SustainedPressureAlertsJob(StreamJob):
    """Flags patients whose last ``n_readings`` examinations all show dangerous blood pressure.

    The state store keeps only each patient's latest readings, as older ones can't affect an alert.
    Each batch upserts an alert, or null, for the affected patients without reading earlier batches.
    """

    inputs = ("exams",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, n_readings: int = 3):
        super().__init__(spark, path)
        schema = (
            "patient_id bigint, "
            "alert struct<latest_exam_id: bigint, first_day: date, peak_ap_hi: int>"
        )
        self.patients = UpsertTable(spark, f"{path}/patients", schema, ["patient_id"])
        self.last_written = self.patients.versions
        self.readings = n_readings

    def prepare(self, exams_df: DataFrame) -> DataFrame:
        dangerous = DANGEROUS_PRESSURE.applies().alias("dangerous")
        readings_df = filter_traceable_exams(clean(exams_df)).select(
            "patient_id", *EXAM_ORDER, "ap_hi", dangerous
        )
        # Spark's top-k aggregate uses a bounded heap and returns the newest readings first. Partial
        # aggregation before the shuffle keeps a patient with many rows from overloading a task.
        reading = F.struct(*EXAM_ORDER, "ap_hi", "dangerous")
        latest_readings = InternalFunction.collect_top_k(reading, self.readings, False)
        alert = F.struct(
            F.element_at("latest.id", 1).alias("latest_exam_id"),
            F.to_date(F.array_min("latest.examined_at")).alias("first_day"),
            F.array_max("latest.ap_hi").alias("peak_ap_hi"),
        )
        return (
            deduplicate_stream(readings_df, ["id"])
            .groupBy("patient_id")
            .agg(latest_readings.alias("latest"))
            .where(F.size("latest") == self.readings)
            .select(
                "patient_id",
                F.when(F.array_min("latest.dangerous"), alert).alias("alert"),
            )
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.patients.upsert(batch_no, batch_df)

    def result(self) -> DataFrame:
        alerts_df = self.patients.read().where(F.col("alert").isNotNull())
        return alerts_df.select("patient_id", "alert.*")
