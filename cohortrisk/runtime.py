"""Spark runtime helpers for partitioning, caching, configuration and concurrency."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
WORK_PARTITIONS_KEY = "spark.cohortrisk.partitions"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run as threads in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for compute-heavy work such as model fitting, regardless of data size.

    Uses ``WORK_PARTITIONS_KEY`` if set, then ``SHUFFLE_PARTITIONS_KEY``, then the default
    parallelism (normally one task per core).
    """
    configured_partitions = spark.conf.get(WORK_PARTITIONS_KEY, None) or spark.conf.get(
        SHUFFLE_PARTITIONS_KEY, None
    )
    return int(configured_partitions or spark.sparkContext.defaultParallelism)


def spread(rows: DataFrame, multiplier: int = 1) -> DataFrame:
    """Repartition round-robin into ``multiplier`` times ``get_task_count`` partitions.

    The explicit partition count prevents adaptive query execution from coalescing them.
    """
    return rows.repartition(multiplier * get_task_count(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor memory and disk, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 3,
) -> list[Result]:
    """Run independent Spark actions in a thread pool so serial steps don't idle the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
