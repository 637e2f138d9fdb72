"""Tests for JDBC exports and reads using an embedded database."""

import pytest
from cohortrisk.runtime import settings
from cohortrisk.sources.database import (
    Database,
    DatabaseError,
    ModuloPartitioner,
    RangePartitioner,
    embedded_database,
)
from cohortrisk.sources.tables import from_records, read_table
from tests.comparing import assert_same_rows

# The URL and credentials are fake, and no connection is ever opened with them.
UNREACHABLE_DATABASE = Database(
    "jdbc:nowhere://anna:first-secret@db.invalid/heart?password=second-secret",
    {"user": "anna", "password": "third-secret", "driver": "missing.anna.third-secret"},
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded:
        yield embedded


def test_range_partitioned_read_includes_out_of_bounds_rows(spark, database):
    rows = [(None,), (-1e9,), (10.0,), (10.0,), (49.5,), (50.0,), (1e9,)]
    database.replace_table(from_records(spark, rows, "weight double"), "weights")
    result_df = database.query(
        spark, "SELECT * FROM weights", RangePartitioner("weight", 10, 90)
    )
    assert result_df.rdd.getNumPartitions() == database.connections
    assert_same_rows(result_df.collect(), rows)


def test_modulo_partitioned_read_balances_skew_and_returns_all_rows(spark, database):
    rows = [(170, age) for age in range(80)] + [
        (None, None),
        (-3, 1),
        (2**31 - 1, 2**31 - 1),
    ]
    database.replace_table(from_records(spark, rows, "height int, age int"), "people")
    result_df = database.query(
        spark, "SELECT * FROM people", ModuloPartitioner(("height", "age"))
    )
    partitions = result_df.rdd.glom().collect()
    assert len(partitions) == database.connections and max(map(len, partitions)) <= 11
    assert_same_rows([row for partition in partitions for row in partition], rows)


def test_reads_connection_settings_from_session_config(spark):
    with pytest.raises(DatabaseError, match="No database is configured"):
        Database.from_settings(spark)
    # Fake connection settings.
    jdbc_options = {
        "url": "jdbc:mysql://db.invalid/heart",
        "password": "made-up",
        "connections": "3",
    }
    with settings(
        spark,
        {f"spark.cohortrisk.jdbc.{key}": value for key, value in jdbc_options.items()},
    ):
        database = Database.from_settings(spark)
    assert database == Database(jdbc_options["url"], {"password": "made-up"}, 3)
    assert database.quote("ap_hi") == "`ap_hi`"
