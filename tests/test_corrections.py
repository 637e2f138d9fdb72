"""Tests that batch tables reach the same state regardless of batching, replays or interruptions."""

import random

import pytest
from pyspark.sql import functions as F

from cohortrisk.jobs.corrections import CorrectedExams, CorrectedReports
from cohortrisk.operators.cleaning import clean
from cohortrisk.operators.rates import build_all_reports
from cohortrisk.plans.corrections import REFRESH_REPORTS_AFTER_CORRECTIONS_SQL
from cohortrisk.sources.arrivals import split_by_arrival
from cohortrisk.sources.batch_tables import BatchTable, UpsertTable, compact
from cohortrisk.sources.commits import get_active_commits, new_commit
from cohortrisk.sources.database import SPARK_ERRORS
from cohortrisk.sources.tables import from_records, load_table, read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.executed import count_files_per_scan
from tests.made_up import make_correction, make_exam, table


def merge(spark, store, batch_no, *corrections):
    store.merge(batch_no, table(spark, "exam_corrections", list(corrections)))


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_table.append(0, spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        batch_table.append(
            1, spark.range(100).where(F.assert_true(F.col("id") < 99).isNull())
        )
    # Simulate a crash between writing a batch's data files and its _SUCCESS marker.
    uncommitted_writer = spark.range(50).write
    uncommitted_writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    uncommitted_writer.parquet(str(tmp_path / "00000001-batch-0"))
    assert 1 not in batch_table and batch_table.read().count() == 2
    for _ in range(2):
        batch_table.append(1, spark.range(2, 4))
    assert sorted(row.id for row in batch_table.read().collect()) == [0, 1, 2, 3]


def test_rejects_out_of_order_batch(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_table.append(5, spark.range(1))
    with pytest.raises(ValueError, match="must rise"):
        batch_table.append(4, spark.range(1))


def test_snapshots_reduce_files_read_and_preserve_rows(spark, tmp_path):
    schema = "key int, value int"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    expected = {}
    for batch_no in range(5):
        rows = [(0, batch_no), (batch_no + 1, batch_no)]
        upsert_table.upsert(batch_no, from_records(spark, rows, schema))
        assert dict(upsert_table.read(before=batch_no).collect()) == expected
        expected.update(rows)
        assert dict(upsert_table.read().collect()) == expected
        assert_same_rows(upsert_table.read_batch(batch_no).collect(), rows)
    assert (
        len({file.rpartition("/")[0] for file in upsert_table.read().inputFiles()}) == 2
    )


def test_compaction_rewrites_each_batch_once_and_preserves_rows(spark, tmp_path):
    path = str(tmp_path)
    batch_table = BatchTable(spark, path, "id bigint")
    for batch_no in range(6):
        batch_table.append(
            batch_no, spark.range(10 * batch_no, 10 * batch_no + 10), f"rows{batch_no}"
        )
        if batch_no % 3 == 2:
            assert [compact(spark, path), compact(spark, path)] == [3, 0]
    assert len(read_table(spark, path).inputFiles()) == 2
    reopened_table = BatchTable(spark, path, "id bigint")
    reopened_table.append(5, spark.range(50, 60), "rows5")
    reopened_table.append(6, spark.range(60, 70))
    for df, expected in [
        (read_table(spark, path), range(70)),
        (reopened_table.read(before=5), range(50)),
        (reopened_table.read_batch(5), range(50, 60)),
    ]:
        assert sorted(row.id for row in df.collect()) == list(expected)


def test_compaction_stops_at_snapshot(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_no, write in enumerate(
        [batch_table.append, batch_table.replace, *[batch_table.append] * 2]
    ):
        write(batch_no, spark.range(batch_no, batch_no + 1))
    assert compact(spark, str(tmp_path)) == 2
    assert sorted(row.id for row in read_table(spark, str(tmp_path)).collect()) == [
        1,
        2,
        3,
    ]


def test_overlapping_compactions_do_not_duplicate_batches():
    batch_ranges = [*((batch_no, batch_no) for batch_no in range(5)), (0, 2), (2, 3)]
    commits = [
        new_commit("table", last, False, "", first) for first, last in batch_ranges
    ]
    active_ranges = [
        (commit.first_no, commit.batch_no) for commit in get_active_commits(commits)
    ]
    assert active_ranges == [(0, 0), (1, 1), (2, 3), (4, 4)]


def test_arrival_batches_are_consecutive_and_complete(spark, small_dir):
    corrections_df = load_table(spark, small_dir, "exam_corrections")
    batches = [
        [row.received_at for row in batch.collect()]
        for batch in split_by_arrival(corrections_df, 4)
    ]
    assert sum(map(len, batches)) == corrections_df.count()
    assert all(
        max(earlier) < min(later) for earlier, later in zip(batches, batches[1:])
    )


def test_applies_latest_change_regardless_of_arrival_order(spark, tmp_path):
    store = CorrectedExams(spark, str(tmp_path / "a store's folder"))
    store.initialise(
        table(
            spark,
            "exams",
            [make_exam(1), make_exam(2), make_exam(3), make_exam(4), make_exam(4)],
        )
    )
    first_changes = [
        make_correction(10, 1, "delete", at=5),
        make_correction(11, 2, at=5, ap_hi=None),
    ]
    merge(
        spark,
        store,
        1,
        *first_changes,
        make_correction(12, 3, "delete", at=1),
        make_correction(13, 9, "delete"),
    )
    late_changes = [
        make_correction(20, 1, at=4),
        make_correction(9, 2, at=5),
        make_correction(21, 4, "DELETE"),
    ]
    merge(
        spark,
        store,
        2,
        *late_changes,
        make_correction(22, 3, at=2, ap_hi=150),
        make_correction(23, 5),
    )
    with pytest.raises(ValueError, match="Batch 2 is stored with other rows"):
        merge(spark, store, 2, make_correction(99, 4, "delete"))
    merge(spark, store, 3, *first_changes)
    records = store.read().select("id", "ap_hi", "last_change_id").collect()
    assert_same_rows(
        records, [(2, None, 11), (3, 150, 22), (4, 115, None), (5, 115, 23)]
    )
    assert store.effect_of(3).isEmpty()


def test_reports_update_when_records_change_category_or_are_removed(spark, tmp_path):
    store = CorrectedReports(spark, str(tmp_path))
    exams = [
        make_exam(1, gluc=9),
        make_exam(2, gluc=2, cardio=1),
        make_exam(3, gluc=2, cardio=None),
    ]
    exams.append(make_exam(4, height=0))
    store.initialise(table(spark, "exams", exams))
    changes = [
        make_correction(1, 1, ap_hi=999),
        make_correction(2, 2, "delete"),
        make_correction(3, 4),
    ]
    merge(spark, store, 1, *changes)
    glucose_rows = store.read().where("report = 'risk_gluc'").drop("report").collect()
    assert_same_rows(glucose_rows, [("1", 1, 0, 0.0), ("2", 1, None, None)])
    assert_same_rows(
        store.read().collect(), build_all_reports(clean(store.exams.read())).collect()
    )


def test_small_batch_prunes_base_table_files(spark, medium_dir, tmp_path):
    store = CorrectedExams(spark, str(tmp_path))
    exams_df = load_table(spark, medium_dir, "exams")
    store.initialise(exams_df)
    merge(spark, store, 1, make_correction(1, exams_df.first().id))
    delta_df = store.effect_of(1)
    assert sorted(row.sign for row in delta_df.collect()) == [-1, 1]
    assert (
        len(store.base.read().inputFiles()) == 8
        and max(count_files_per_scan(delta_df)) == 1
    )


def test_shuffled_replayed_and_interrupted_batches_match_full_refresh(
    spark, awkward_dir, tmp_path
):
    changes = [
        row.asDict()
        for row in load_table(spark, awkward_dir, "exam_corrections").collect()
    ]
    random.Random(4).shuffle(changes)

    def reopen_store() -> CorrectedReports:
        store = CorrectedReports(spark, str(tmp_path))
        store.initialise(load_table(spark, awkward_dir, "exams"))
        return store

    merge(spark, reopen_store(), 1, *changes[:200])
    merge(spark, reopen_store(), 1, *reversed(changes[:200]), changes[0])
    # Simulate a crash after the records are merged but before the reports are updated.
    merge(spark, reopen_store().exams, 2, *changes[100:400])
    merge(spark, reopen_store(), 3, *changes[300:])
    assert_matches_sql(
        reopen_store().read(), REFRESH_REPORTS_AFTER_CORRECTIONS_SQL, awkward_dir
    )
