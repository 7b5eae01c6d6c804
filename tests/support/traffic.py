"""Collect scan metrics, shuffle metrics and physical plans from Spark jobs."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle rows and bytes written, and the maximum shuffle rows read by a single task.

    `n_scanned` is the number of input rows read from tables.
    """

    n_rows: int = 0
    n_bytes: int = 0
    largest_task: int = 0
    n_scanned: int = 0


@contextmanager
def track_shuffle_metrics(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield metrics for the jobs run in the `with` block. They are populated only on exit."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ShuffleMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id) is not None:
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.n_rows += stage.shuffleWriteRecords()
            metrics.n_bytes += stage.shuffleWriteBytes()
            metrics.n_scanned += stage.inputRecords()
            if stage.shuffleReadRecords() > metrics.largest_task:
                quantiles = sc._gateway.new_array(sc._jvm.double, 1)
                quantiles[0] = 1.0
                summary = jvm_context.statusStore().taskSummary(
                    stage_id, stage.attemptId(), quantiles
                )
                max_records = summary.get().shuffleReadMetrics().readRecords().head()
                metrics.largest_task = max(metrics.largest_task, int(max_records))


def get_write_plan(spark: SparkSession, folder_name: str) -> str:
    """Return the physical plan of the latest write to a folder named `folder_name`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(
        plan for plan in plans if re.search(rf"Arguments: \S+/{folder_name},", plan)
    )
