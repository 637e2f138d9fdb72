"""Helpers to read and write Parquet tables and to create DataFrames from in-memory records."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortrisk.schemas import TABLE_SCHEMAS
from cohortrisk.sources.commits import get_active_commits, list_commits
from cohortrisk.sources.files import children


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, expected_schema: str | None = None
) -> DataFrame:
    """Read a Parquet table and validate that it has the columns of ``expected_schema``.

    Those columns are cast to their expected types, and extra columns pass through unchanged. Just
    setting the reader's schema would silently fill missing columns with nulls. For a table that a
    streaming job appends to, only committed batches are read.
    """
    commit_paths = [
        commit.path for commit in get_active_commits(list_commits(spark, path))
    ]
    df = spark.read.parquet(*(commit_paths or [path]))
    fields = StructType.fromDDL(expected_schema).fields if expected_schema else []
    if missing := [f.name for f in fields if f.name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    actual_types = {f.name: f.dataType for f in df.schema}
    casts = {f.name: f.dataType for f in fields if f.dataType != actual_types[f.name]}
    return df.withColumns(
        {name: df[name].cast(data_type) for name, data_type in casts.items()}
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def replace_table(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Overwrite the named table under ``data_dir`` and read it back.

    Refuses to overwrite anything that doesn't look like Spark output, so that a mistyped path
    can't delete unrelated files.
    """
    spark = df.sparkSession
    path = table_path(data_dir, name)
    if not all(
        child.startswith(("part-", "_", ".")) for child in children(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark"
        )
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def from_records(
    spark: SparkSession, records: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from mappings keyed by column name, or from sequences in schema order."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(struct.names, record, strict=True))
        )
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
