"""Spark session creation, and helpers for broadcast limits and parallelism."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_SETTING = "spark.basketwise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
MAX_CONCURRENT_JOBS = 4


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("basketwise")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def matrix_fits_broadcast(spark: SparkSession, n_rows: int, n_cols: int) -> bool:
    """Return whether a matrix of doubles fits within the broadcast size limit."""
    max_bytes = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return 8 * n_rows * n_cols <= max_bytes


def task_count(
    spark: SparkSession, n_rows: int, *, least_rows: int, most_rows: int
) -> int:
    """Choose a task count that uses all cores, subject to the minimum and maximum rows per task."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = ceil(n_rows / most_rows)
    return max(1, min_tasks, min(cores * ceil(min_tasks / cores), n_rows // least_rows))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable]) -> list:
    """Run independent jobs in a thread pool to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
