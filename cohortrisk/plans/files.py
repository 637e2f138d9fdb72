"""Queries over the raw source file lines stored in ``exam_lines``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.jobs.intake import clean_lines, clean_named_lines, store_parsed
from cohortrisk.operators.parsing import audit_files, infer_types
from cohortrisk.plans import shared_sql as sql
from cohortrisk.schemas import CLEANED_COLUMNS, RECORD_COLUMNS, RECORD_TYPES
from cohortrisk.sources.scratch import new_scratch_path
from cohortrisk.sources.tables import load_table


def clean_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the source files and return its output table."""
    return clean_lines(
        load_table(spark, data_dir, "exam_lines"), new_scratch_path(spark, "intake")
    ).table


def clean_files_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the source files, resolving columns by header name and keeping any extra fields."""
    lines = load_table(spark, data_dir, "exam_lines")
    keep_cols = ("line_id", "file_name", "extra_fields")
    cleaned = clean_named_lines(
        lines, new_scratch_path(spark, "intake"), keep=keep_cols
    ).table
    return cleaned.select("line_id", "file_name", *CLEANED_COLUMNS, "extra_fields")


def parse_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source files into typed records, flagging malformed lines instead of failing."""
    parsed = store_parsed(
        load_table(spark, data_dir, "exam_lines"), new_scratch_path(spark, "intake")
    )
    return parsed.select("line_id", *RECORD_COLUMNS, "malformed")


def infer_exam_file_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to identify mismatches with the declared schema."""
    return infer_types(load_table(spark, data_dir, "exam_lines"))


def exam_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its raw, malformed and clean rows and duplicate ids."""
    return audit_files(load_table(spark, data_dir, "exam_lines"))


LINES = """(
    SELECT *, line_no > 1 AND trim(line_text, ' ' || chr(9) || chr(13)) <> '' AS is_record,
           [regexp_replace(trim(field, ' ' || chr(9) || chr(13)), '^"(.*)"$', '\\1', 's')
            FOR field IN string_split(
                if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text), ';')
           ] AS cells
    FROM exam_lines)"""


def _try_cast_sql(cell: str, kind: str) -> str:
    pattern = "[+-]?[0-9]+" + ("([.][0-9]+)?" if kind == "double" else "")
    return (
        f"if(regexp_full_match({cell}, '{pattern}'), try_cast({cell} AS {kind}), NULL)"
    )


TYPED_CELLS = ", ".join(
    f"{_try_cast_sql(f'cells[{position}]', data_type)} AS {name}"
    for position, (name, data_type) in enumerate(RECORD_TYPES.items(), 1)
)
RECORD_LIST = ", ".join(RECORD_COLUMNS)
PARSED = f"""(
    SELECT *, len(cells) <> 13
              OR list_count([{RECORD_LIST}]) < len([c FOR c IN cells IF c <> '']) AS malformed
    FROM (SELECT line_id, file_name, cells, {TYPED_CELLS} FROM {LINES} WHERE is_record))"""

CLEAN_EXAM_FILES_SQL = f"SELECT {sql.CLEANED_LIST} FROM {sql.cleaned(PARSED)}"

NAMED_CELLS = ", ".join(
    f"{_try_cast_sql(f'cells[list_position(names, {name!r})]', 'double')} AS {name}"
    for name in RECORD_COLUMNS
)
CLEAN_FILES_BY_HEADER_SQL = f"""
    WITH headers AS (
        SELECT file_name, [translate(cell, '{ascii_uppercase}', '{ascii_lowercase}')
                           FOR cell IN cells] AS names
        FROM {LINES} WHERE line_no = 1),
    records AS (
        SELECT line_id, file_name, {NAMED_CELLS},
               list_sort([name || '=' || cells[list_position(names, name)]
                          FOR name IN list_distinct(names)
                          IF name NOT IN {("", *RECORD_COLUMNS)}
                             AND cells[list_position(names, name)] <> '']) AS extra_fields
        FROM {LINES} JOIN headers USING (file_name) WHERE is_record)
    SELECT line_id, file_name, {sql.CLEANED_LIST}, extra_fields
    FROM (SELECT *, try_cast(round(age / 365.25) AS INT) AS age_years,
                 {sql.round_two_places(sql.BMI)} AS bmi
          FROM records WHERE {sql.IS_PLAUSIBLE_EXAM})"""

PARSE_EXAM_FILES_SQL = f"SELECT line_id, {RECORD_LIST}, malformed FROM {PARSED}"

INFER_EXAM_FILE_TYPES_SQL = f"""
    WITH cells AS (
        SELECT file_name, unnest({list(RECORD_COLUMNS)}) AS column_name,
               nullif(unnest(if(is_record, cells[:13], [])), '') AS cell
        FROM {LINES}),
    counts AS (
        SELECT file_name, column_name, count(cell) AS filled_cells,
               count({_try_cast_sql("cell", "int")}) AS ints,
               count({_try_cast_sql("cell", "bigint")}) AS bigints,
               count({_try_cast_sql("cell", "double")}) AS doubles
        FROM cells GROUP BY ALL)
    SELECT file_name, column_name, filled_cells,
           CASE filled_cells WHEN 0 THEN 'string' WHEN ints THEN 'int' WHEN bigints THEN 'bigint'
                WHEN doubles THEN 'double' ELSE 'string' END AS inferred_type,
           filled_cells - CASE column_name WHEN 'id' THEN bigints WHEN 'weight' THEN doubles
                               ELSE ints END AS unreadable_cells
    FROM counts"""

EXAM_FILE_AUDIT_SQL = f"""
    SELECT file_name, header_ok, count(line_id) AS raw_rows,
           count(*) FILTER (malformed) AS malformed_rows,
           count(*) FILTER {sql.IS_PLAUSIBLE_EXAM} AS clean_rows,
           count(id) - count(DISTINCT id) AS repeated_ids
    FROM (SELECT file_name,
                 bool_or(line_no = 1 AND strlen(header) = length(header)
                         AND lower(header) = '{";".join(RECORD_COLUMNS)}') AS header_ok
          FROM (SELECT *, array_to_string(cells, ';') AS header FROM {LINES}) GROUP BY ALL)
    LEFT JOIN {PARSED} USING (file_name)
    GROUP BY ALL"""
