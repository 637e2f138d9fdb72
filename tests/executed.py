"""Helpers for inspecting Spark execution metrics after a DataFrame has been collected."""

from contextlib import contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame


def count_files_per_scan(df: DataFrame) -> list[int]:
    """Return the number of files read per scan in the final plan. Reused shuffles add no scans."""

    def collect_file_counts(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return [node.metrics().apply("numFiles").value()]
        if node_type == "AdaptiveSparkPlanExec":
            return collect_file_counts(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_file_counts(node.plan())
        children = node.children()
        return [
            n
            for i in range(children.size())
            for n in collect_file_counts(children.apply(i))
        ]

    return collect_file_counts(df._jdf.queryExecution().executedPlan())


@contextmanager
def bytes_read_by_stage(spark):
    """Yield a list that is populated on exit with each stage's input bytes (files and cache)."""
    sc = spark.sparkContext
    tag = uuid4().hex
    input_bytes = []
    sc.addJobTag(tag)
    try:
        yield input_bytes
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            # Long sessions evict stages from the status store, starting with skipped stages.
            with suppress(Py4JJavaError):
                input_bytes.append(
                    jvm_sc.statusStore().lastStageAttempt(stage_id).inputBytes()
                )
