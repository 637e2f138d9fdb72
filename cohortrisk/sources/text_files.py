"""Readers for raw examination files: delimited text with a header on the first line."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrisk.functions.cells import SEPARATOR, is_blank
from cohortrisk.schemas import RECORD_SCHEMA


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = SEPARATOR,
    schema: str | None = RECORD_SCHEMA,
) -> DataFrame:
    """Read well-formed CSV with Spark's reader. ``schema=None`` infers types in an extra pass."""
    return spark.read.csv(
        path, schema=schema, sep=sep, header=True, inferSchema=schema is None
    )


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``line_text``, skipping blank lines and the first line of each file.

    Runs in one pass with no shuffle, and large files are split across tasks. Spark's CSV reader
    can't be used here: if line 1 is blank, it treats the first record as the header.
    """

    def drop_header_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_file_id = 0
        for batch in filter(len, batches):
            file_ids = batch["file"].to_numpy()
            is_header = (file_ids != 0) & (
                file_ids != np.append(prev_file_id, file_ids[:-1])
            )
            prev_file_id = file_ids[-1]
            yield batch.select(["line_text"]).filter(~is_header)

    is_first_split = F.col("_metadata.file_block_start") == 0
    file_id = (
        F.when(is_first_split, F.xxhash64("_metadata.file_path"))
        .otherwise(0)
        .alias("file")
    )
    df = spark.read.text(path, lineSep="\n").select(
        file_id, F.col("value").alias("line_text")
    )
    records_df = df.mapInArrow(drop_header_lines, "line_text string")
    return records_df.where(~is_blank(F.col("line_text")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line as ``file_name``, ``line_no`` (1-based) and ``line_text``, for auditing.

    A first pass counts the lines in each file split. The cumulative counts give each split its
    line number offset, which avoids processing a whole file in a single task.
    """
    df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    window = Window.partitionBy("file_name").orderBy("split")
    offsets_df = (
        df.groupBy("file_name", "split")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select(
            "file_name",
            "split",
            (F.sum("size").over(window) - F.col("last")).alias("shift"),
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return df.join(offsets_df, ["file_name", "split"]).select(
        "file_name", line_no, "line_text"
    )
