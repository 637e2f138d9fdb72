"""Streaming Parquet sources, and job backfills that replay stored tables."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cohortrisk.schemas import TABLE_SCHEMAS
from cohortrisk.sources.arrivals import DEFAULT_NUM_BATCHES
from cohortrisk.sources.files import is_directory
from cohortrisk.sources.tables import load_table, table_path
from cohortrisk.streaming.job import StreamJob

MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the table's declared schema."""
    reader = _reader(spark, table, files_per_batch or MAX_FILES_PER_BATCH)
    return reader.option("recursiveFileLookup", "true").parquet(input_dir)


class TableReplay:
    """Replays a stored table as a stream of about ``n_batches`` micro-batches, without copying it.

    Spark assigns whole files to micro-batches. If there are fewer files than batches, each file is
    read in several ``passes``, each of which selects one hash partition of the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        n_batches: int = DEFAULT_NUM_BATCHES,
    ):
        self.spark = spark
        self.table = table
        self.path = table_path(data_dir, table)
        n_files = max(1, len(load_table(spark, data_dir, table).inputFiles()))
        self.passes = math.ceil(n_batches / n_files)
        self.files_per_batch = min(math.ceil(n_files / n_batches), MAX_FILES_PER_BATCH)

    def stream(self, passes_started: int) -> DataFrame:
        """Return the union of one source per pass. Passes not yet started match no files."""
        reader = _reader(self.spark, self.table, self.files_per_batch)
        if is_directory(self.spark, self.path):
            reader = reader.option("basePath", self.path)
        parent_dir, _, name = self.path.rpartition("/")
        assigned_pass = F.pmod(F.xxhash64("received_at"), F.lit(self.passes))
        # A file stream accepts a directory or a glob but not a single file, hence the braces.
        sources = [
            reader.parquet(
                f"{parent_dir}/{{{name if pass_no < passes_started else 'not-begun'}}}"
            )
            .select(StructType.fromDDL(TABLE_SCHEMAS[self.table]).names)
            .where(assigned_pass == pass_no)
            for pass_no in range(self.passes)
        ]
        return reduce(DataFrame.union, sources)


def backfill(
    job: StreamJob, data_dir: str, n_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay a job's input tables through it and return its output."""
    replays = [
        TableReplay(job.spark, data_dir, table, n_batches) for table in job.inputs
    ]
    for passes_started in range(1, max(replay.passes for replay in replays) + 1):
        job.start(
            *[replay.stream(passes_started) for replay in replays]
        ).awaitTermination()
    return job.result()


def _reader(spark: SparkSession, table: str, files_per_batch: int) -> DataStreamReader:
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark skips late files that are over a week older than the newest file.
        .option("maxFileAge", "36500d")
    )
