"""Check that streaming jobs produce the same results regardless of arrival order or restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from cohortrisk.plans import streams
from cohortrisk.plans.inputs import load_served_forest
from cohortrisk.plans.requests import validate_requests
from cohortrisk.runtime import SHUFFLE_PARTITIONS_KEY, settings
from cohortrisk.sources.batch_tables import BatchTable
from cohortrisk.sources.tables import load_table, read_table
from cohortrisk.streaming.dedup import deduplicate_stream
from cohortrisk.streaming.exams import (
    ExamCleaningJob,
    DailyIntakeJob,
    RiskReportsJob,
    SustainedPressureAlertsJob,
)
from cohortrisk.streaming.replay import backfill, read_parquet_stream
from cohortrisk.streaming.requests import RequestAssessmentJob, OutcomeMatchingJob
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_edge_case_tables, day, make_exam, write_rows

JOBS = {
    ExamCleaningJob: streams.STREAM_CLEAN_EXAM_FILES_SQL,
    RiskReportsJob: streams.STREAM_RISK_REPORTS_SQL,
    DailyIntakeJob: streams.STREAM_DAILY_CLINIC_INTAKE_SQL,
    SustainedPressureAlertsJob: streams.STREAM_SUSTAINED_PRESSURE_ALERTS_SQL,
    RequestAssessmentJob: streams.STREAM_ASSESS_REQUESTS_SQL,
    OutcomeMatchingJob: streams.STREAM_REQUEST_OUTCOMES_SQL,
}


@pytest.mark.parametrize("kind", JOBS)
def test_output_is_exactly_once_when_job_fails_after_write(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    model_args = (
        [load_served_forest(spark, awkward_dir)]
        if "score_requests" in kind.inputs
        else []
    )
    tables = {name: make_edge_case_tables()[name] for name in kind.inputs}
    for rows in tables.values():
        random.Random(9).shuffle(rows)

    def write_input_files(part: int) -> None:
        for name, rows in tables.items():
            write_rows(tmp_path / name / f"{part}.parquet", name, rows[part::3])

    def run_job():
        job = kind(spark, str(tmp_path / "job"), *model_args)
        return job.drain(
            *[
                read_parquet_stream(spark, str(tmp_path / name), name, 1)
                for name in kind.inputs
            ]
        )

    def fail_after(write):
        def write_and_fail(*args):
            write(*args)
            raise InterruptedError

        return write_and_fail

    write_input_files(0)
    run_job()
    write_input_files(1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", fail_after(BatchTable.append))
        patch.setattr(BatchTable, "replace", fail_after(BatchTable.replace))
        run_job()
    write_input_files(2)
    assert_matches_sql(run_job(), JOBS[kind], awkward_dir)


def test_new_and_late_exams_create_update_and_retract_alert(spark, tmp_path):
    def ingest(*readings: tuple[int, float, int]) -> list[tuple]:
        rows = [
            make_exam(id, patient_id=1, examined_at=day(day_offset), ap_hi=ap_hi)
            for id, day_offset, ap_hi in readings
        ]
        write_rows(tmp_path / "inbox" / f"{readings[0][0]}.parquet", "exams", rows)
        job = SustainedPressureAlertsJob(spark, str(tmp_path / "job"))
        alerts_df = job.drain(
            read_parquet_stream(spark, str(tmp_path / "inbox"), "exams")
        )
        return [row[1:] for row in alerts_df.collect()]

    assert ingest((1, 5, 150), (1, 5, 150), (2, 6, 160)) == []
    assert ingest((3, 1, 190), (4, 0, 110)) == [(2, day(1).date(), 190)]
    assert ingest((5, 6, 140)) == [(5, day(5).date(), 160)]
    assert ingest((6, 5.5, 139)) == []


def test_invalid_requests_are_quarantined_once_with_violations(
    spark, awkward_dir, tmp_path
):
    job = RequestAssessmentJob(
        spark, str(tmp_path), load_served_forest(spark, awkward_dir)
    )
    backfill(job, awkward_dir)
    expected = (
        validate_requests(spark, awkward_dir)
        .where("NOT valid")
        .drop("valid")
        .distinct()
    )
    assert_same_rows(
        job.invalid.read()["request_id", "violations"].collect(), expected.collect()
    )


def test_backfill_reports_row_counts_per_micro_batch(spark, medium_dir, tmp_path):
    job = ExamCleaningJob(spark, str(tmp_path))
    cleaned_df = backfill(job, medium_dir)
    batch_counts = job.counts.facts().values()
    assert len(batch_counts) == 3 and all(
        counts["raw_rows"] > counts["clean_rows"] for counts in batch_counts
    )
    assert sum(counts["clean_rows"] for counts in batch_counts) == cleaned_df.count()


def test_backfill_reads_multi_file_table_in_place(spark, awkward_dir, tmp_path):
    load_table(spark, awkward_dir, "exams").repartition(7).write.parquet(
        str(tmp_path / "exams.parquet")
    )
    job = DailyIntakeJob(spark, str(tmp_path / "job"))
    assert_matches_sql(backfill(job, str(tmp_path)), JOBS[DailyIntakeJob], awkward_dir)
    assert (
        "exams.parquet/part-" in (tmp_path / "job/checkpoint/sources/0/2").read_text()
    )


def test_backfill_reads_partitioned_table_in_place_with_session_shuffle_partitions(
    spark, awkward_dir, tmp_path
):
    exams_df = load_table(spark, awkward_dir, "exams").withColumn(
        "year", F.year("received_at")
    )
    exams_df.write.parquet(
        str(tmp_path / "exams.parquet"), partitionBy=["year", "clinic_id"]
    )
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "11"}):
        result = backfill(DailyIntakeJob(spark, str(tmp_path / "job")), str(tmp_path))
    assert_matches_sql(result, JOBS[DailyIntakeJob], awkward_dir)
    assert (
        "exams.parquet/year=" in (tmp_path / "job/checkpoint/sources/0/2").read_text()
    )
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 11


@pytest.mark.parametrize("kind", [SustainedPressureAlertsJob, OutcomeMatchingJob])
def test_micro_batches_do_not_read_previous_output(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    model_args = (
        [load_served_forest(spark, awkward_dir)]
        if "score_requests" in kind.inputs
        else []
    )
    for name in kind.inputs:
        rows = make_edge_case_tables()[name]
        for part in range(6):
            write_rows(tmp_path / name / f"{part}.parquet", name, rows[part::6])
    job = kind(spark, str(tmp_path / "job"), *model_args)
    with monkeypatch.context() as patch, settings(spark, {SHUFFLE_PARTITIONS_KEY: "2"}):
        patch.delattr(DataFrameReader, "parquet")
        query = job.start(
            *[
                read_parquet_stream(spark, str(tmp_path / name), name, 1)
                for name in kind.inputs
            ]
        )
        query.awaitTermination()
    assert len(job.last_written.commits()) == 6
    assert_matches_sql(job.result(), JOBS[kind], awkward_dir)


def test_skewed_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "if(id % 100 = 0, id, -1) AS id"
    )
    skewed_df.write.parquet(str(tmp_path / "inbox"))
    stream = deduplicate_stream(
        spark.readStream.schema(skewed_df.schema).parquet(f"{tmp_path}/inbox"), ["id"]
    )
    writer = stream.writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    [state] = query.lastProgress["stateOperators"]
    assert state["numRowsUpdated"] == 3_001
    assert state["customMetrics"]["numDroppedDuplicateRows"] < 40


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    for id in (1, 2):
        write_rows(tmp_path / "inbox" / f"{id}.parquet", "exams", [make_exam(id)])
        if id == 2:
            os.utime(tmp_path / "inbox" / "2.parquet", (10**9, 10**9))
        job = DailyIntakeJob(spark, str(tmp_path / "job"))
        assert (
            job.drain(read_parquet_stream(spark, str(tmp_path / "inbox"), "exams"))
            .first()
            .raw_rows
            == id
        )
