"""Materialize intermediate results in the shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from basketwise.sources.folders import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="basketwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return (
        get_checkpoint_folder(spark) / f"basketwise-{label}-{uuid.uuid4().hex}"
    ).path


class ScratchTable:
    """A temporary Parquet copy of ``rows`` in the checkpoint folder, read back with ``spark`` if given.

    The table is deleted by ``remove``, at the end of the enclosing ``scratch_scope``, or on application exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        spark: SparkSession | None = None,
        options: Mapping[str, str] | None = None,
    ):
        spark = spark or rows.sparkSession
        self._folder = TemporaryFolder(get_checkpoint_folder(spark))
        _scoped_temp_folders.get([]).append(self._folder)
        path = (self._folder.location / "rows").path
        rows.write.options(**options or {}).parquet(path)
        self.rows = spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a ``ScratchTable`` to truncate lineage and give later joins accurate size statistics."""
    return ScratchTable(rows, spark).rows


def materialize_and_release(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, and delete the intermediate scratch tables it created."""
    with scratch_scope():
        result = materialize(build())
        result_folder = _scoped_temp_folders.get().pop()
    _scoped_temp_folders.get([]).append(result_folder)
    return result


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving their partitioning, for workloads that scan them repeatedly."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in the block or decorated function, so they don't accumulate."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()
