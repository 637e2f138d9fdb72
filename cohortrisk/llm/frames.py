"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortrisk.llm.arrays import bounded_slices, byte_lengths
from cohortrisk.runtime import settings
from cohortrisk.sources.scratch import checkpoint, materialize

# Bytes of text a task processes at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20

# Spark's 64 MB default is too large: the JVM and each worker would hold several copies of a batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Upstream shuffle files are no longer needed once a result is written to shared storage.
RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a table in shared storage and clean up its shuffle files."""
    with settings(df.sparkSession, RELEASE_SHUFFLES):
        return materialize(df, label)


def checkpointed(df: DataFrame) -> DataFrame:
    """Like ``stored``, but for a few very wide rows. Uses a checkpoint, which Spark can clean up."""
    with settings(df.sparkSession, RELEASE_SHUFFLES):
        # The setting only applies to DataFrames created while it is active.
        return checkpoint(df.select("*"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_canonical_names(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rename the columns to ``doc_id``, ``text`` and ``other_<i>`` to avoid name collisions."""
    if missing := {id_col, text_col} - set(docs.columns):
        raise ValueError(f"The documents lack the columns {', '.join(sorted(missing))}")
    renames = {id_col: "doc_id", text_col: "text"}
    return docs.toDF(
        *(renames.get(name, f"other_{i}") for i, name in enumerate(docs.columns))
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single row."""
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``inputs`` by an Arrow UDF.

    ``compute`` yields one array per new column for each batch, preserving row order. Only the
    inputs leave the JVM, and there is no shuffle. If the session has no Arrow batch byte limit
    configured, it is set to ``BATCH_BYTES``, which does not affect results.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.StructArray.from_arrays(columns, names)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(evaluate, return_type).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    return (
        df.withColumn(result_col, compute_udf(input_struct))
        .withColumns({name: F.col(result_col)[name] for name in names})
        .drop(result_col)
    )
