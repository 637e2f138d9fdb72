import os
import re

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.made_up import (
    make_edge_case_tables,
    forest_trees,
    make_learnable_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.sql.warehouse.dir", str(session_dir / "warehouse"))
        # Use a time zone with DST to catch code that applies the session zone to naive timestamps.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(session_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_write_pairs_all_rows(monkeypatch):
    """Fail on Cartesian products, nested loop joins or row-at-a-time Python UDFs in write plans.

    Jobs do much of their work in intermediate writes, so every write is checked.
    """
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("learnable"), make_learnable_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {"forest_trees": forest_trees()}
    )
