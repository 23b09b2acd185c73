"""Atomic writes of Parquet folders.

Files are written to a hidden staging folder that readers ignore, then committed with a single rename. Nothing is
overwritten or deleted, so a job that fails midway leaves its target unchanged. There are two layouts:

``version=N``  each folder is a full snapshot of a table or model; the highest version is current
``commit=N``   each folder holds appended rows; the table is the union of all commits

Requires atomic folder renames, as provided by HDFS and POSIX file systems.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwise.sources.folders import Location
from basketwise.sources.local import as_schema, create_small_dataframe

SUMMARY_FILE = "_summary.json"


@contextmanager
def staged(parent: Location, name: str) -> Iterator[Location]:
    """Yield a hidden staging folder, and rename it to ``parent/name`` if the block succeeds."""
    staging = parent / f"_staging-{uuid.uuid4().hex}"
    staging.create_folder()
    yield staging
    staging.rename_to(parent / name)


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the published version numbers in ascending order."""
    return _list_partition_numbers(Location(spark, path), "version")


def stage_new_version(
    spark: SparkSession, path: str
) -> AbstractContextManager[Location]:
    """Return a context manager that stages the next version and publishes it on success."""
    return staged(
        Location(spark, path),
        f"version={max(list_versions(spark, path), default=0) + 1}",
    )


def current_version(spark: SparkSession, path: str) -> Location:
    """Return the latest version folder under ``path``, or ``path`` itself if it is unversioned."""
    versions = list_versions(spark, path)
    return (
        Location(spark, path) / f"version={versions[-1]}"
        if versions
        else Location(spark, path)
    )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``path``, and read it back."""
    spark = rows.sparkSession
    with stage_new_version(spark, path) as folder:
        rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(current_version(spark, path).path)


class AppendOnlyTable:
    """An append-only Parquet table. ``spark.read.parquet(path)`` returns exactly the committed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = options or {}
        self.folder = Location(spark, path)
        self.schema = as_schema(schema)
        self.partition_by = list(partition_by)
        self._summaries: dict[int, dict] = {}

    def commits(self) -> list[int]:
        """Return the commit ids in ascending order."""
        return _list_partition_numbers(self.folder, "commit")

    def commit_folder(self, commit_id: int) -> Location:
        return self.folder / f"commit={commit_id}"

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    def append_once(self, rows: DataFrame, commit_id: int) -> None:
        """Append rows idempotently: skip the write if ``commit_id`` already exists, as it does on a replay."""
        if not self.commit_folder(commit_id).exists():
            self.append(rows, commit_id)

    def append(
        self,
        rows: DataFrame,
        commit_id: int,
        summarize: Callable[[DataFrame], dict] | None = None,
    ) -> None:
        """Commit rows with an optional summary of the written data. Fails if ``commit_id`` already exists."""
        rows = rows.select(self.schema.names)
        if self.partition_by:
            # Rebalance to avoid small files and to split large partitions across several writers.
            rows = rows.hint("rebalance", *self.partition_by)
        with staged(self.folder, f"commit={commit_id}") as folder:
            rows.write.mode("append").options(**self.options).partitionBy(
                self.partition_by
            ).parquet(folder.path)
            if summarize:
                (folder / SUMMARY_FILE).write_json(
                    summarize(self.spark.read.schema(self.schema).parquet(folder.path))
                )

    def summary(self, commit_id: int) -> dict:
        """Return a commit's summary. Commits are immutable, so it is cached after the first read."""
        if commit_id not in self._summaries:
            self._summaries[commit_id] = (
                self.commit_folder(commit_id) / SUMMARY_FILE
            ).read_json()
        return self._summaries[commit_id]

    def without_stored(
        self, rows: DataFrame, keys: Sequence[str], predicate: Column | str = "true"
    ) -> DataFrame:
        """Anti-join ``rows`` against the existing rows that match ``predicate``, with null-safe key equality."""
        if not self.commits():
            return rows
        existing_keys = self.read().filter(predicate).select(*keys)
        return rows.join(
            existing_keys,
            [rows[key].eqNullSafe(existing_keys[key]) for key in keys],
            "left_anti",
        )

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits, or all commits by default."""
        paths = [
            self.commit_folder(commit_id).path
            for commit_id in (self.commits() if commits is None else commits)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(self.schema.names)


def _list_partition_numbers(folder: Location, partition_col: str) -> list[int]:
    names = folder.names(f"{partition_col}=*") if folder.is_folder() else []
    return sorted(int(name.partition("=")[2]) for name in names)
