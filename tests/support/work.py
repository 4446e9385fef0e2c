"""Capture Spark stage metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class Stage(NamedTuple):
    """Metrics for an executed stage."""

    tasks: int
    rows_read: int
    shuffled_bytes: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Stage]]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        if (info := tracker.getStageInfo(stage_id)) and info.numCompletedTasks:
            metrics = jvm_sc.statusStore().lastStageAttempt(stage_id)
            rows_read = metrics.inputRecords() + metrics.shuffleReadRecords()
            stages.append(
                Stage(info.numCompletedTasks, rows_read, metrics.shuffleWriteBytes())
            )
