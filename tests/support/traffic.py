"""Measure the shuffle write and output bytes of Spark jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the ``shuffled`` and ``written`` byte counts for jobs run in the block, populated once it exits."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = SimpleNamespace(shuffled=0, written=0)
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            metrics.shuffled += store.lastStageAttempt(stage_id).shuffleWriteBytes()
            metrics.written += store.lastStageAttempt(stage_id).outputBytes()
