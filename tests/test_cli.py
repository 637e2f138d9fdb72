"""End-to-end CLI tests, from file ingestion to advice."""

import pytest

from cohortrisk.cli import main
from cohortrisk.runtime import settings
from cohortrisk.schemas import RECORD_COLUMNS
from cohortrisk.sources.database import SETTINGS_PREFIX, embedded_database
from cohortrisk.sources.tables import load_table, read_table, table_path
from tests.made_up import make_request, write_rows

SMALL_FOREST_ARGS = ("--trees", 5, "--depth", 4)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    with embedded_database(spark) as database:
        jdbc_options = {"url": database.url, **database.options}
        with settings(
            spark, {SETTINGS_PREFIX + key: value for key, value in jdbc_options.items()}
        ):
            yield run_command


@pytest.fixture(scope="module")
def files(spark, small_dir, tmp_path_factory):
    csv_dir = str(tmp_path_factory.mktemp("delivery") / "files")
    exams_df = (
        load_table(spark, small_dir, "exams").select(*RECORD_COLUMNS).repartition(3)
    )
    exams_df.write.csv(csv_dir, sep=";", header=True)
    return csv_dir


def test_runs_jobs_individually(spark, run, files, small_dir, tmp_path):
    cleaned_path = tmp_path / "cardio_cleaned.parquet"
    model_path = tmp_path / "model"
    assert "age_years" in run("clean", files, tmp_path)
    assert "Could not export risk_age" in run("export", tmp_path, status=1)
    assert "4. Tang HA Do 2" in run("analyze", cleaned_path, tmp_path)
    assert "failed" not in run("export", tmp_path, "--status-dir", tmp_path / "status")
    assert "1. Bình thường" in run("charts")
    assert "|true" in run(
        "sql", cleaned_path, "SELECT min(ap_hi) >= 70 FROM cardio_table"
    )
    assert "importance_rank" in run(
        "train", cleaned_path, model_path, *SMALL_FOREST_ARGS
    )
    run("deploy", model_path, tmp_path)
    form_args = [
        "age_years=66",
        "ap_hi=170",
        "weight=99",
        "cholesterol=3",
        "smoke=true",
    ]
    advice = run("advise", model_path, *form_args)
    assert advice == run("advise", tmp_path / "deployed_trees.parquet", *form_args)
    assert (
        "at_risk" in advice
        and "2. Your BMI is 36.4" in advice
        and "4. Quit smoking" in advice
    )
    run("assess", table_path(small_dir, "score_requests"), model_path, tmp_path)
    assessments_df = read_table(spark, table_path(tmp_path, "assessments"))
    assert (
        assessments_df.count() == load_table(spark, small_dir, "score_requests").count()
    )


def test_pipeline_resumes_after_partial_run(run, files, small_dir, tmp_path):
    command = [
        "run",
        files,
        table_path(small_dir, "score_requests"),
        tmp_path,
        *SMALL_FOREST_ARGS,
    ]
    assert "|  train|" not in run(*command, "--stop-after", "analyze")
    assert "| assess|       5|      2|" in run(*command)


def test_audit_reports_each_file(run, files, tmp_path):
    assert run("audit", files, tmp_path).count(".csv|true") == 3


def test_correct_command_is_idempotent(spark, run, small_dir, tmp_path):
    corrections_path, exams_path = (
        table_path(small_dir, name) for name in ("exam_corrections", "exams")
    )
    run(
        "correct", tmp_path, corrections_path, "--batch", 1, "--exams-table", exams_path
    )
    first_run_rows = read_table(spark, table_path(tmp_path, "risk_bp")).collect()
    run("correct", tmp_path, corrections_path, "--batch", 2)
    assert (
        read_table(spark, table_path(tmp_path, "risk_bp")).collect() == first_run_rows
    )


def test_stream_assess_requires_model_and_outputs_advice(run, small_dir, tmp_path):
    write_rows(
        tmp_path / "inbox" / "1.parquet",
        "score_requests",
        [make_request(1, smoke=True)],
    )
    command = ["stream", "assess", tmp_path / "job", tmp_path / "inbox"]
    assert "needs --model" in run(*command, status=1)
    assert "[smoking]" in run(
        *command, "--model", table_path(small_dir, "forest_trees")
    )


def test_stream_resumes_after_compaction(spark, run, small_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job" / "assessments")
    model_path = table_path(small_dir, "forest_trees")
    assert "no complete batch" in run("compact", output_dir, status=1)
    for batch_no, merged_count in enumerate([0, 2, 0]):
        write_rows(
            input_dir / f"{batch_no}.parquet",
            "score_requests",
            [make_request(batch_no)],
        )
        run("stream", "assess", tmp_path / "job", input_dir, "--model", model_path)
        assert f"Merged {merged_count} batches" in run("compact", output_dir)
    assert sorted(
        row.request_id for row in read_table(spark, output_dir).collect()
    ) == [0, 1, 2]


def test_query_writes_all_rows_regardless_of_display_limit(
    spark, run, small_dir, tmp_path
):
    run("query", "risk_by_age", small_dir, "--rows", 1, "--output-dir", tmp_path)
    assert read_table(spark, table_path(tmp_path, "risk_by_age")).count() == 4


@pytest.mark.parametrize(
    ("field", "message"),
    [
        ("pulse=70", "no field pulse"),
        ("ap_hi=300", "limits: ap_hi"),
        ("ap_hi=high", "ap_hi"),
    ],
)
def test_advise_reports_invalid_form_fields(run, small_dir, field, message):
    assert message in run(
        "advise", table_path(small_dir, "forest_trees"), field, status=1
    )
