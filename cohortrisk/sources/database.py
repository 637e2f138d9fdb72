"""Relational database access over JDBC."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortrisk.runtime import is_single_process

SETTINGS_PREFIX = "spark.cohortrisk.jdbc."

# Exceptions that Spark raises when a read or write fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

SECRET_KEY_PATTERN = r"user|password|pwd|secret|token"
URL_CREDENTIALS_PATTERN = rf"(?:{SECRET_KEY_PATTERN})\w*=([^&;]+)|//([^/:@]+):([^/@]+)@"


class DatabaseError(RuntimeError):
    """A database connection or request failed. The message contains no credentials."""


class RangePartitioner(NamedTuple):
    """Partitions a read by ranges of a numeric column. Values outside the bounds are still read."""

    column: str
    low: int
    high: int


class ModuloPartitioner(NamedTuple):
    """Partitions a read by the sum of integer columns modulo the partition count.

    Nulls count as zero. No bounds are needed, and rows stay spread across partitions even if one
    column is skewed.
    """

    columns: tuple[str, ...]


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error message."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


@dataclass(frozen=True)
class Database:
    """A JDBC database and its connection settings.

    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``batchsize``.
    ``connections`` is the maximum number of tasks that may connect concurrently.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database that the session's ``spark.cohortrisk.jdbc.*`` settings name."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise DatabaseError(f"No database is configured: set {SETTINGS_PREFIX}url")
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def redact(self, text: str) -> str:
        """Mask this database's URL and credentials in ``text``."""
        secrets = [
            self.options[key]
            for key in self.options
            if re.search(SECRET_KEY_PATTERN, key, re.I)
        ]
        secrets += [
            part
            for match in re.findall(URL_CREDENTIALS_PATTERN, self.url, re.I)
            for part in match
        ]
        for secret in sorted(filter(None, [self.url, *secrets]), key=len, reverse=True):
            text = text.replace(secret, "***")
        return text

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Drop and recreate a table, then load ``df`` into it."""
        options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        with self._reporting(f"Could not write {table}"):
            df.write.format("jdbc").mode("overwrite").save(
                url=self.url, dbtable=table, **options
            )

    def query(
        self,
        spark: SparkSession,
        sql: str,
        partitioner: RangePartitioner | ModuloPartitioner | None = None,
    ) -> DataFrame:
        """Run a query in the database. Pass ``partitioner`` to read a large result in parallel."""
        options = {"fetchsize": 10_000, **self.options}
        predicates = None
        if isinstance(partitioner, ModuloPartitioner):
            modulus = self.connections
            terms = (
                f"MOD(COALESCE({self.quote(c)}, 0), {modulus})"
                for c in partitioner.columns
            )
            partition_expr = f"ABS(MOD({' + '.join(terms)}, {modulus}))"
            predicates = [
                f"{partition_expr} = {partition_id}" for partition_id in range(modulus)
            ]
        elif partitioner:
            options.update(
                partitionColumn=partitioner.column,
                lowerBound=partitioner.low,
                upperBound=partitioner.high,
                numPartitions=self.connections,
            )
        with self._reporting("Could not query the database"):
            return spark.read.options(**options).jdbc(
                self.url, f"({sql}) q", predicates=predicates
            )

    def count_rows(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the database."""
        return int(self.query(spark, f"SELECT COUNT(*) AS n FROM {table}").first()[0])

    @contextmanager
    def _reporting(self, error_prefix: str) -> Iterator[None]:
        try:
            yield
        except SPARK_ERRORS as error:
            # Suppress exception chaining, as the original error may contain credentials.
            raise DatabaseError(
                f"{error_prefix}: {self.redact(summarize_error(error))}"
            ) from None


def resolve_database(
    spark: SparkSession, database: Database | None = None
) -> AbstractContextManager[Database]:
    """Return a context manager for the given, configured or embedded database, in that order."""
    if database or spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        return nullcontext(database or Database.from_settings(spark))
    return embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit. No server is started.

    It is visible only to this process, so it suits trial runs and tests in single-process sessions.
    """
    if not is_single_process(spark):
        raise DatabaseError(
            f"Executors can't reach an embedded database: set {SETTINGS_PREFIX}url"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:cohortrisk_{uuid4().hex}"
    try:
        yield Database(
            f"{url};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
        )
    finally:
        # Derby raises an exception even when the drop succeeds.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
