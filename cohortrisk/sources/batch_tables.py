"""Parquet tables with exactly-once writes of numbered batches.

Each batch is written to a new directory and is committed only once Spark writes its ``_SUCCESS``
marker. Writes are therefore atomic, and repeating a batch number is a no-op. Callers that assign
batch numbers manually pass a fingerprint, so that reusing a number for different data raises an
error. Only one application may write to a table at a time.
"""

from collections.abc import Iterable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators.latest import latest_per_key
from cohortrisk.sources.commits import (
    Commit,
    get_active_commits,
    list_commits,
    new_commit,
)
from cohortrisk.sources.tables import from_records


class BatchTable:
    """A table that each batch either appends to or replaces."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: list[Commit] | None = None

    def __contains__(self, batch_no: int) -> bool:
        return any(commit.batch_no == batch_no for commit in self.commits())

    def commits(self) -> list[Commit]:
        """Return the commits in batch order. The writer caches them to avoid listing files."""
        return self._written or list_commits(self.spark, self.path)

    def append(self, batch_no: int, df: DataFrame, fingerprint: str = "") -> None:
        self._commit(new_commit(self.path, batch_no, False, fingerprint), df)

    def replace(self, batch_no: int, df: DataFrame, fingerprint: str = "") -> None:
        self._commit(new_commit(self.path, batch_no, True, fingerprint), df)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        commits = [c for c in self.commits() if before is None or c.batch_no < before]
        return self._read(get_active_commits(commits))

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows written by a single batch."""
        batch_commits = [
            c for c in self.commits() if c.first_no == c.batch_no == batch_no
        ]
        return self._read(batch_commits)

    def _read(self, commits: Iterable[Commit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        if not paths:
            return from_records(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit(self, commit: Commit, df: DataFrame) -> None:
        existing_commits = self.commits()
        batch_no = commit.batch_no
        fingerprints = {c.batch_no: c.fingerprint for c in existing_commits}
        if batch_no in fingerprints:
            if fingerprints[batch_no] != commit.fingerprint:
                raise ValueError(
                    f"Batch {batch_no} is stored with other rows; take a new number"
                )
            return
        if batch_no < max(fingerprints, default=0):
            raise ValueError(
                f"Batch numbers must rise from 0, so {batch_no} comes too late"
            )
        # Invalidate the cache first: a write that raises may still have committed.
        self._written = None
        _write_commit(df, commit)
        self._written = [*existing_commits, commit]


class UpsertTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    A batch normally writes only its own rows. A full snapshot is written instead when the batch
    count reaches ``snapshot_every``, and again each time the count doubles. Reads then scan at most
    the later half of the history, and the amortized rewrite cost per batch is at most two batches'
    worth of rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        snapshot_every: int = 50,
    ):
        self.versions = BatchTable(spark, path, f"{schema}, batch_no bigint")
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def upsert(self, batch_no: int, df: DataFrame, fingerprint: str = "") -> None:
        """Upsert a batch, which must contain at most one row per key."""
        df = df.withColumn("batch_no", F.lit(batch_no).cast("bigint"))
        committed_batches = {commit.batch_no for commit in self.versions.commits()}
        num_intervals, remainder = divmod(
            len(committed_batches) + 1, self.snapshot_every
        )
        if remainder or num_intervals.bit_count() > 1:
            self.versions.append(batch_no, df, fingerprint)
        else:
            versions_df = self.versions.read(before=batch_no).unionByName(df)
            snapshot_df = latest_per_key(versions_df, self.key, ["batch_no"])
            self.versions.replace(batch_no, snapshot_df, fingerprint)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally prior to a batch or only for ``keys``."""
        versions_df = self.versions.read(before)
        if keys is not None:
            versions_df = versions_df.join(
                keys.select(self.key).distinct(), self.key, "left_semi"
            )
        return latest_per_key(versions_df, self.key, ["batch_no"]).drop("batch_no")

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read the rows upserted by a single batch."""
        commit_df = self.versions.read_batch(batch_no)
        return commit_df.where(F.col("batch_no") == batch_no).drop("batch_no")


def compact(spark: SparkSession, path: str) -> int:
    """Merge the batches since the last compaction or snapshot into one commit of full-sized files.

    Returns the number of batches compacted. Each row is rewritten only once across repeated runs.
    Readers use the new commit as soon as it is complete. No files are deleted, so compaction can
    run concurrently with the table's writer.
    """
    commits = get_active_commits(list_commits(spark, path))
    if not commits:
        raise ValueError(f"{path} holds no complete batch")
    deltas = list(
        takewhile(
            lambda c: c.first_no == c.batch_no and not c.is_snapshot, commits[::-1]
        )
    )
    if len(deltas) < 2:
        return 0
    newest, oldest = deltas[0], deltas[-1]
    merged = new_commit(
        path, newest.batch_no, False, newest.fingerprint, oldest.batch_no
    )
    _write_commit(
        spark.read.parquet(*(commit.path for commit in deltas)).hint("rebalance"),
        merged,
    )
    return len(deltas)


def _write_commit(df: DataFrame, commit: Commit) -> None:
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(commit.path)
