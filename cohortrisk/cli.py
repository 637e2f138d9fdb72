"""Command-line interface: ``python -m cohortrisk <command> ...``."""

import argparse
import logging
import re
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs import (
    dashboard,
    export,
    intake,
    reports,
    serving,
    stages,
    training,
)
from cohortrisk.jobs.corrections import CorrectedReports
from cohortrisk.models import ModelNotFoundError
from cohortrisk.models.classifiers import random_forest
from cohortrisk.operators.assessment import advice_messages, with_messages
from cohortrisk.operators.parsing import audit_files, infer_types
from cohortrisk.operators.requests import FORM_DEFAULTS
from cohortrisk.operators.sql import run_sql
from cohortrisk.plans.catalog import QUERIES
from cohortrisk.schemas import FEATURES, TABLE_SCHEMAS
from cohortrisk.sources import batch_tables
from cohortrisk.sources.database import Database, DatabaseError, summarize_error
from cohortrisk.sources.tables import read_table, replace_table
from cohortrisk.sources.text_files import read_numbered_lines, read_record_lines
from cohortrisk.streaming import exams, requests
from cohortrisk.streaming.replay import read_parquet_stream

Arguments = argparse.Namespace

STREAM_JOBS = {
    "clean": exams.ExamCleaningJob,
    "reports": exams.RiskReportsJob,
    "intake": exams.DailyIntakeJob,
    "alerts": exams.SustainedPressureAlertsJob,
}
SCORING_STREAM_JOBS = {
    "assess": requests.RequestAssessmentJob,
    "outcomes": requests.OutcomeMatchingJob,
}

BOOLEAN_STRINGS = {
    "true": True,
    "yes": True,
    "1": True,
    "false": False,
    "no": False,
    "0": False,
}

# User errors, reported with a short message instead of a traceback.
USAGE_ERRORS = (
    AnalysisException,
    DatabaseError,
    ModelNotFoundError,
    OSError,
    ValueError,
)


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean input files and overwrite the cleaned table."""
    job = intake.clean_named_files if args.by_header else intake.clean_files
    job(spark, args.files, args.output_dir)


def audit(spark: SparkSession, args: Arguments) -> None:
    """Audit input files and quarantine malformed lines and rejected records."""
    lines_df = read_numbered_lines(spark, args.files)
    intake.quarantine(intake.store_parsed(lines_df, args.output_dir), args.output_dir)
    replace_table(infer_types(lines_df), args.output_dir, "file_types")
    replace_table(audit_files(lines_df), args.output_dir, "file_audit").show(
        truncate=False
    )


def analyze(spark: SparkSession, args: Arguments) -> None:
    """Rebuild and show the nine reports."""
    reports.analyze(spark, args.cleaned_table, args.output_dir)


def export_tables(spark: SparkSession, args: Arguments) -> None:
    """Export the cleaned table and the reports to the database."""
    sources = export.standard_sources(args.folder)
    database = Database.from_settings(spark)
    if args.status_dir:
        status_df = export.resume_export(spark, sources, database, args.status_dir)
    else:
        status_df = export.export_tables(spark, sources, database)
    status_df.show(status_df.count(), truncate=60)
    if failed := [
        status.table_name for status in status_df.tail(len(sources)) if status.error
    ]:
        raise DatabaseError(f"Could not export {', '.join(failed)}")


def charts(spark: SparkSession, args: Arguments) -> None:
    """Read the dashboard's chart data from the database."""
    _output_result(
        dashboard.read_charts(spark, Database.from_settings(spark)), "chart_data", args
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the random forest."""
    features = None if args.all_columns else tuple(args.features)
    selection = training.Selection(
        features, args.exclude, args.split_key, args.max_fit_rows
    )
    forest = random_forest(args.trees, args.depth)
    training.train(spark, args.cleaned_table, args.model, forest, selection)


def deploy(spark: SparkSession, args: Arguments) -> None:
    """Save a trained forest as a tree table for fast scoring and explanations."""
    training.deploy(spark, args.model, args.output_dir)


def assess(spark: SparkSession, args: Arguments) -> None:
    """Score a table of forms and overwrite the assessments table."""
    serving.assess_table(spark, args.requests_table, args.model, args.output_dir).show(
        5, False
    )


def advise(spark: SparkSession, args: Arguments) -> None:
    """Score a single form and print its verdict and advice. Omitted fields use the defaults."""
    overrides = {name: _parse_form_value(name, text) for name, text in args.fields}
    model = serving.load_serving_model(spark, args.model)
    assessment_df = serving.assess_records(spark, [FORM_DEFAULTS | overrides], model)
    result = with_messages(assessment_df).first()
    if not result.valid:
        raise ValueError(f"Outside the form's limits: {', '.join(result.violations)}")
    print(f"Verdict: {result.verdict}. {result.verdict_line}")
    for row in advice_messages(assessment_df).collect():
        print(f"{row.advice_no}. {row.message}")


def run(spark: SparkSession, args: Arguments) -> None:
    """Run the pipeline from input files to assessments, skipping completed stages."""
    stages.run_stages(
        read_record_lines(spark, args.files),
        args.requests_table,
        args.output_dir,
        Database.from_settings(spark),
        args.stop_after,
        random_forest(args.trees, args.depth),
    ).show()


def correct(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of corrections into an examination store and refresh its nine reports."""
    store = CorrectedReports(spark, args.store)
    if args.exams_table:
        store.initialise(read_table(spark, args.exams_table, TABLE_SCHEMAS["exams"]))
    store.merge(
        args.batch,
        read_table(spark, args.corrections_table, TABLE_SCHEMAS["exam_corrections"]),
    )
    reports.store_reports(store.read(), args.store)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job over the Parquet files in its input directories."""
    if args.job in STREAM_JOBS:
        job = STREAM_JOBS[args.job](spark, args.folder)
    elif args.model:
        model = serving.load_serving_model(spark, args.model)
        job = SCORING_STREAM_JOBS[args.job](spark, args.folder, model)
    else:
        raise ValueError(f"The {args.job} job needs --model")
    if len(args.inboxes) != len(job.inputs):
        raise ValueError(
            f"The {args.job} job needs an inbox for {' and for '.join(job.inputs)}"
        )
    sources = zip(args.inboxes, job.inputs, strict=True)
    streams = [
        read_parquet_stream(spark, path, table, args.files_per_batch)
        for path, table in sources
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _output_result(job.result(), args.job, args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files a streaming job has added to a table since the last compaction."""
    print(f"Merged {batch_tables.compact(spark, args.table)} batches")


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run ad hoc SQL against the cleaned table, available as cardio_table."""
    _output_result(
        run_sql(read_table(spark, args.cleaned_table), args.statement),
        "sql_result",
        args,
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a directory of the service's tables."""
    _output_result(QUERIES[args.name](spark, args.data_dir), args.name, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cohortrisk", description="Heart-screening analytics."
    )
    parser.add_argument(
        "--settings", type=Path, help="a properties file of Spark settings"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *positionals: str, **kwargs):
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **kwargs
        )
        sub.set_defaults(action=action)
        for positional in positionals:
            sub.add_argument(positional)
        return sub

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output-dir", help="store the whole result in this folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    forest_parser = argparse.ArgumentParser(add_help=False)
    forest_parser.add_argument("--trees", type=int, default=100)
    forest_parser.add_argument("--depth", type=int, default=10)

    sub = add_command("clean", clean, "files", "output_dir")
    sub.add_argument(
        "--by-header", action="store_true", help="read columns by name, not by place"
    )
    add_command("audit", audit, "files", "output_dir")
    add_command("analyze", analyze, "cleaned_table", "output_dir")
    sub = add_command("export", export_tables, "folder")
    sub.add_argument(
        "--status-dir", help="keep statuses here, and skip tables already exported"
    )
    add_command("charts", charts, parents=[output_parser])
    sub = add_command("train", train, "cleaned_table", "model", parents=[forest_parser])
    feature_group = sub.add_mutually_exclusive_group()
    feature_group.add_argument(
        "--features", nargs="+", default=FEATURES, metavar="COLUMN"
    )
    feature_group.add_argument(
        "--all-columns", action="store_true", help="learn from every column"
    )
    sub.add_argument("--exclude", nargs="+", default=(), metavar="COLUMN")
    sub.add_argument(
        "--split-key", metavar="COLUMN", help="keep equal values on the same side"
    )
    sub.add_argument(
        "--max-fit-rows", type=int, help="fit on at most so many training rows"
    )
    add_command("deploy", deploy, "model", "output_dir")
    add_command("assess", assess, "requests_table", "model", "output_dir")
    sub = add_command("advise", advise, "model")
    sub.add_argument("fields", type=_parse_key_value, nargs="*", metavar="FIELD=VALUE")
    sub = add_command(
        "run", run, "files", "requests_table", "output_dir", parents=[forest_parser]
    )
    sub.add_argument("--stop-after", choices=stages.STAGES, default=stages.STAGES[-1])
    sub = add_command("correct", correct, "store", "corrections_table")
    sub.add_argument(
        "--batch", type=int, required=True, help="the batch's number, rising from 1"
    )
    sub.add_argument(
        "--exams-table", help="the examinations with which to start a new store"
    )
    sub = add_command("stream", stream, parents=[output_parser])
    sub.add_argument("job", choices=[*STREAM_JOBS, *SCORING_STREAM_JOBS])
    sub.add_argument("folder", help="where the job keeps its tables and checkpoint")
    sub.add_argument("inboxes", nargs="+")
    sub.add_argument("--model")
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_command("compact", compact, "table")
    add_command("sql", sql, "cleaned_table", "statement", parents=[output_parser])
    sub = add_command(
        "query",
        query,
        parents=[output_parser],
        formatter_class=argparse.RawTextHelpFormatter,
    )
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument("data_dir")
    sub.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("cohortrisk").setLevel(logging.INFO)
    try:
        lines = args.settings.read_text().splitlines() if args.settings else []
        file_conf = [
            _parse_key_value(line)
            for line in map(str.strip, lines)
            if line and line[0] != "#"
        ]
        builder = SparkSession.builder.appName("cohortrisk").config(
            map=dict(file_conf + args.conf)
        )
        args.action(builder.getOrCreate(), args)
    except USAGE_ERRORS as error:
        print(f"cohortrisk: {summarize_error(error)}", file=sys.stderr)
        return 1
    return 0


def _parse_key_value(text: str) -> tuple[str, str]:
    """Parse a key-value pair separated by an equals sign or whitespace."""
    key, value = re.split(r"\s*=\s*|\s+", text, maxsplit=1)
    return key, value


def _parse_form_value(name: str, text: str) -> int | float | bool:
    if name not in FORM_DEFAULTS:
        raise ValueError(
            f"The form has no field {name}; it has {', '.join(FORM_DEFAULTS)}"
        )
    field_type = type(FORM_DEFAULTS[name])
    try:
        return BOOLEAN_STRINGS[text.lower()] if field_type is bool else field_type(text)
    except (KeyError, ValueError):
        raise ValueError(f"{name} can't be {text!r}") from None


def _output_result(df: DataFrame, table_name: str, args: Arguments) -> None:
    if args.output_dir:
        df = replace_table(df, args.output_dir, table_name)
    df.show(args.rows, truncate=False)
