"""Tests for batch job reports, SQL parameters, table overwrites and scratch paths."""

import pyarrow.parquet as pq
import pytest
from cohortrisk.operators.sql import preview, run_sql
from cohortrisk.plans import reports
from cohortrisk.sources import scratch
from cohortrisk.sources.tables import load_table, replace_table


@pytest.mark.parametrize(
    "query",
    [
        reports.risk_by_age,
        reports.risk_by_bmi,
        reports.risk_by_pressure,
        reports.sql_report_by_column,
    ],
)
def test_individual_reports_are_sorted_ascending_nulls_first(spark, awkward_dir, query):
    keys = [row[0] for row in query(spark, awkward_dir).collect()]
    assert len(keys) > 3 and keys == sorted(
        keys, key=lambda key: (key is not None, key)
    )


@pytest.mark.parametrize("column", ["nothing", "gender + 1", "gender` FROM x --", ""])
def test_sql_report_rejects_unknown_column(spark, small_dir, column):
    with pytest.raises(ValueError, match="has no column"):
        reports.sql_report_by_column(spark, small_dir, column)


def test_run_sql_handles_special_characters_in_identifiers_and_values(spark):
    df = spark.range(9).selectExpr("id AS `a.b``c`")
    statement = "SELECT IDENTIFIER(:column), :text FROM numbers ORDER BY 1 DESC"
    result = run_sql(df, statement, "numbers", {"column": "a.b`c"}, {"text": "' OR 1"})
    assert [tuple(row) for row in preview(result, 2).collect()] == [
        (8, "' OR 1"),
        (7, "' OR 1"),
    ]


def test_replace_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    unrelated_file = tmp_path / "numbers.parquet" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path), "numbers")
    assert unrelated_file.read_text() == "keep"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    paths = {scratch.new_scratch_path(spark, "trial") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(checkpoint_dir.rstrip("/")) for path in paths
    )


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.cohortrisk.unset")
    monkeypatch.setattr(scratch, "is_single_process", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.new_scratch_path(spark, "trial")
