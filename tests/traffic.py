"""Helpers for measuring the shuffle and output bytes of Spark jobs."""

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class IOMetrics:
    """An action's return value, shuffle write bytes and output bytes."""

    result: object
    shuffled: int
    written: int


def measure_io(spark, action: Callable) -> IOMetrics:
    sc = spark.sparkContext
    store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()

    def get_job_ids() -> set[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids, result = get_job_ids(), action()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return IOMetrics(
        result,
        sum(s.shuffleWriteBytes() for s in stages),
        sum(s.outputBytes() for s in stages),
    )


def measure_single_shuffle_bytes(df, key: str) -> int:
    """Return the shuffle write bytes from repartitioning the DataFrame once by `key`."""
    return measure_io(
        df.sparkSession, df.repartition(key).write.format("noop").mode("overwrite").save
    ).shuffled
