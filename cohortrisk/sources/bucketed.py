"""A Parquet table bucketed by its join key, so that joins on that key don't shuffle it."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.sources.files import Journal, qualify_path

BUCKET_ID_PATTERN = r"_(\d+)\."


class BucketedTable:
    """A write-once bucketed table.

    Spark reads bucketing metadata only from its catalog, so the files are registered as an external
    table under a unique temporary name, just long enough to write them or to plan a read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.journal = Journal(spark, path)

    def exists(self) -> bool:
        return "layout" in self.journal.facts()

    def create(self, df: DataFrame) -> None:
        """Deduplicate by key and write the table, unless it already exists.

        The bucket count equals the number of shuffle partitions, so the deduplication shuffle also
        colocates each bucket's rows.
        """
        if self.exists():
            return
        table_name = _generate_table_name()
        n_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.dropDuplicates([self.key])
            .write.bucketBy(n_buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=self._location(table_name)
        )
        self._forget(table_name)
        self.journal.record("layout", folder=table_name, buckets=n_buckets)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the buckets and key range covering ``around``."""
        layout = self.journal.facts().get("layout")
        if layout is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        table_name = _generate_table_name()
        location = (
            self._location(layout["folder"]).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({self.key}) "
            f"SORTED BY ({self.key}) INTO {layout['buckets']} BUCKETS LOCATION '{location}'"
        )
        try:
            df = self.spark.table(table_name)
        finally:
            self._forget(table_name)
        return (
            df if around is None else df.where(self._around(around, layout["buckets"]))
        )

    def _around(self, keys_df: DataFrame, n_buckets: int) -> Column:
        """Build a predicate that lets Spark skip files and pages that can't contain the keys."""
        key = F.col(self.key)
        bucket = F.pmod(F.hash(key), F.lit(n_buckets))
        bucket_ids, low, high = keys_df.agg(
            F.collect_set(bucket), F.min(key), F.max(key)
        ).first()
        file_bucket = F.regexp_extract(
            "_metadata.file_name", BUCKET_ID_PATTERN, 1
        ).cast("int")
        return file_bucket.isin(bucket_ids) & key.between(low, high)

    def _location(self, dir_name: str) -> str:
        return qualify_path(self.spark, f"{self.path}/{dir_name}")

    def _forget(self, table_name: str) -> None:
        """Drop the table from the catalog. It is external, so its files are not deleted."""
        self.spark.sql(f"DROP TABLE {table_name}")


def _generate_table_name() -> str:
    return f"cohortrisk_{uuid4().hex}"
