"""Measure Spark job resource usage from the task metrics in the driver's status store."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class JobMetrics:
    shuffled_rows: int
    shuffled_bytes: int
    task_memory: int
    widest_stage: int


def measure_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    as_java = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    jobs = [
        job for job in as_java(store.jobsList(None)) if job.jobTags().contains(job_tag)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in as_java(job.stageIds())}
    # In a long-running session, skipped stages are quickly evicted from the status store.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id)
    ]
    return JobMetrics(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
        max(stage.peakExecutionMemory() for stage in stages),
        max(stage.numTasks() for stage in stages),
    )
