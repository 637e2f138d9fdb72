"""Queries that merge batches of ``exam_corrections`` into stored tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.jobs.corrections import CorrectedExams, CorrectedReports
from cohortrisk.plans import shared_sql as sql
from cohortrisk.schemas import RECORD_COLUMNS
from cohortrisk.sources.arrivals import split_by_arrival
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.sources.tables import load_table


def merge_exam_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored exams after merging all upserts and deletes."""
    records = _backfill(
        CorrectedExams(spark, new_scratch_path(spark, "corrected")), spark, data_dir
    )
    exam_day = F.to_date("examined_at").alias("exam_day")
    return records.select(
        *RECORD_COLUMNS, "patient_id", "clinic_id", exam_day, "last_change_id"
    )


def refresh_reports_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the nine stored reports without reaggregating unchanged records."""
    return _backfill(
        CorrectedReports(spark, new_scratch_path(spark, "corrected")), spark, data_dir
    )


def _backfill(
    target: CorrectedExams | CorrectedReports, spark: SparkSession, data_dir: str
) -> DataFrame:
    target.initialise(load_table(spark, data_dir, "exams"))
    batches = split_by_arrival(load_table(spark, data_dir, "exam_corrections"))
    for batch_id, batch in enumerate(batches, 1):
        target.merge(batch_id, batch)
    return target.read()


CORRECTED = """(
    SELECT * FROM (
        SELECT * FROM exams
        UNION ALL BY NAME
        SELECT * FROM exam_corrections WHERE change_kind IN ('upsert', 'delete'))
    QUALIFY row_number() OVER (
                PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
            AND change_kind IS DISTINCT FROM 'delete')"""

MERGE_EXAM_CORRECTIONS_SQL = f"""
    SELECT {", ".join(RECORD_COLUMNS)}, patient_id, clinic_id, examined_at::DATE AS exam_day,
           change_id AS last_change_id
    FROM {CORRECTED}"""

REFRESH_REPORTS_AFTER_CORRECTIONS_SQL = sql.risk_reports_sql(sql.cleaned(CORRECTED))
