"""Incremental merge of late-arriving corrections into the stored examinations and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.jobs.running_reports import RunningReports
from cohortrisk.operators.cleaning import clean
from cohortrisk.operators.latest import latest_per_key
from cohortrisk.schemas import VISIT_SCHEMA, VISIT_COLUMNS
from cohortrisk.sources.batch_tables import UpsertTable
from cohortrisk.sources.bucketed import BucketedTable

CHANGE_ORDER = ("changed_at", "change_id")
CHANGES_SCHEMA = (
    f"{VISIT_SCHEMA}, change_kind string, changed_at timestamp_ntz, change_id bigint"
)


class CorrectedExams:
    """A merge-on-read examination table: an immutable base plus the latest change for each id.

    Each batch writes only the changes that take effect. Deletes are stored as tombstones, so an
    older upsert that arrives late can't restore a deleted record.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.base = BucketedTable(spark, f"{path}/base", VISIT_SCHEMA, "id")
        self.changes = UpsertTable(spark, f"{path}/changes", CHANGES_SCHEMA, ["id"])

    def initialise(self, exams_df: DataFrame) -> None:
        """Create the base table with one row per examination, unless it already exists."""
        self.base.create(exams_df.select(*VISIT_COLUMNS))

    def merge(self, batch_no: int, corrections_df: DataFrame) -> None:
        """Apply a batch atomically, ignoring stale changes, duplicates and unknown change kinds.

        Replaying a batch is idempotent. Reusing its number for different changes raises an error.
        """
        valid_df = corrections_df.where(F.col("change_kind").isin("upsert", "delete"))
        valid_df = valid_df.select(*VISIT_COLUMNS, "change_kind", *CHANGE_ORDER)
        version = F.struct(*CHANGE_ORDER)
        current_df = self.changes.read(batch_no, keys=valid_df).select(
            "id", version.alias("in_force")
        )
        updates_df = (
            latest_per_key(valid_df, ["id"], CHANGE_ORDER)
            .join(current_df, "id", "left")
            .where(F.col("in_force").isNull() | (version > F.col("in_force")))
        )
        self.changes.upsert(
            batch_no, updates_df.drop("in_force"), _fingerprint(valid_df)
        )

    def read(self) -> DataFrame:
        """Return the current records with ``last_change_id``, which is null for unchanged rows."""
        changes_df = self.changes.read()
        unchanged_df = self.base.read().join(changes_df, "id", "left_anti")
        return _drop_tombstones(changes_df).unionByName(
            unchanged_df, allowMissingColumns=True
        )

    def effect_of(self, batch_no: int) -> DataFrame:
        """Return the records that a merged batch retracted (``sign`` -1) and added (``sign`` 1)."""
        changes_df = self.changes.read_batch(batch_no)
        history_df = (
            self.changes.versions.read(before=batch_no)
            .unionByName(self.base.read(around=changes_df), allowMissingColumns=True)
            .join(changes_df.select("id"), "id", "left_semi")
        )
        retracted_df = _drop_tombstones(
            latest_per_key(history_df, ["id"], CHANGE_ORDER)
        )
        added_df = _drop_tombstones(changes_df).withColumn("sign", F.lit(1))
        return retracted_df.withColumn("sign", F.lit(-1)).unionByName(added_df)


class CorrectedReports:
    """The nine reports over a corrected examination table. Batches are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.exams = CorrectedExams(spark, f"{path}/exams")
        self.reports = RunningReports(spark, f"{path}/reports")

    def initialise(self, exams_df: DataFrame) -> None:
        """Create the base table and the initial report counts, unless they already exist."""
        self.exams.initialise(exams_df)
        self.reports.add(0, clean(self.exams.base.read()))

    def merge(self, batch_no: int, corrections_df: DataFrame) -> None:
        """Merge a batch, then update the reports with every committed batch not yet applied."""
        if batch_no < 1:
            raise ValueError("Batches of corrections are numbered from 1")
        self.exams.merge(batch_no, corrections_df)
        for commit in self.exams.changes.versions.commits():
            if commit.batch_no not in self.reports.counts:
                self.reports.apply(
                    commit.batch_no, clean(self.exams.effect_of(commit.batch_no))
                )

    def read(self) -> DataFrame:
        return self.reports.read()


def _fingerprint(changes_df: DataFrame) -> str:
    """Compute a digest of the changes that ignores row order and duplicates."""
    hashes_df = changes_df.select(
        F.xxhash64(F.to_json(F.struct("*"))).alias("hash")
    ).distinct()
    return hashes_df.agg(F.hex(F.coalesce(F.bit_xor("hash"), F.lit(0)))).first()[0]


def _drop_tombstones(versions_df: DataFrame) -> DataFrame:
    """Filter out tombstones and select the record columns with ``last_change_id``."""
    live_df = versions_df.where(~F.col("change_kind").eqNullSafe("delete"))
    return live_df.select(*VISIT_COLUMNS, F.col("change_id").alias("last_change_id"))
