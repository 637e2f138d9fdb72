"""Shared helpers that load and prepare query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs import CLEANED_TABLE
from cohortrisk.jobs.intake import store_cleaned
from cohortrisk.jobs.serving import load_stored_forest
from cohortrisk.models.stored_forest import StoredForest
from cohortrisk.operators.cleaning import clean, select_labelled_examples
from cohortrisk.operators.requests import get_distinct_valid_requests, with_diagnosis
from cohortrisk.sources.tables import load_table, table_path


def load_cleaned_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(load_table(spark, data_dir, "exams"))


def write_cleaned_exams(
    spark: SparkSession, data_dir: str, output_dir: str, *keep_cols: str
) -> str:
    """Write the cleaned table to ``output_dir`` and return its path."""
    store_cleaned(load_cleaned_exams(spark, data_dir), output_dir, keep_cols)
    return table_path(output_dir, CLEANED_TABLE)


def load_exam_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_labelled_examples(load_cleaned_exams(spark, data_dir))


def load_served_forest(spark: SparkSession, data_dir: str) -> StoredForest:
    return load_stored_forest(spark, table_path(data_dir, "forest_trees"))


def load_scored_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_served_forest(spark, data_dir).score(
        load_exam_examples(spark, data_dir)
    )


def load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_valid_requests(load_table(spark, data_dir, "score_requests"))


def load_diagnosed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = load_table(spark, data_dir, "request_outcomes")
    return with_diagnosis(load_distinct_requests(spark, data_dir), outcomes)
