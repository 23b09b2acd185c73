"""A merge-on-read Parquet table whose streaming update cost scales with batch size rather than table size."""

from collections.abc import Callable, Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession

from basketwise.sources.commits import AppendOnlyTable, staged, list_versions
from basketwise.sources.folders import Location
from basketwise.sources.sorted_lookup import SMALL_PAGE_OPTIONS, build_key_filter

# Compaction is considered every FEW_BATCHES pending batches. It runs if there is no base yet, if the batches
# total at least a quarter of the base size, or if their count reaches MANY_BATCHES.
FEW_BATCHES, MANY_BATCHES = 16, 1024


class MergeOnReadTable:
    """A table that appends each batch's partial results to ``changes`` and combines them on read with ``merge``.

    ``merge`` must be associative and commutative. Changes are periodically compacted into a snapshot under
    ``base``, sorted by ``order``, so that readers open few folders and can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.order = order
        self.merge = merge
        self.base = Location(spark, path) / "base"
        self.changes = AppendOnlyTable(
            spark,
            (Location(spark, path) / "changes").path,
            schema,
            options=SMALL_PAGE_OPTIONS,
        )

    def exists(self) -> bool:
        return self.changes.folder.is_folder()

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. ``rows`` must already be merged within the batch."""
        self._fold_before(batch_id)
        self.changes.append_once(rows.sortWithinPartitions(*self.order), batch_id)

    def read(self, before: float = inf) -> DataFrame:
        """Read the current snapshot. Pass the latest batch id as ``before`` to exclude that batch."""
        base, batch_ids = self._parts(before)
        rows = self.changes.read(batch_ids)
        if base:
            rows = rows.union(self.spark.read.schema(rows.schema).parquet(base.path))
        return (
            self.merge(rows) if self.merge and len(batch_ids) + bool(base) > 1 else rows
        )

    def read_near(self, rows: DataFrame, before: float = inf) -> DataFrame:
        """Read a superset of the rows that match ``rows`` on the first ``order`` column, which must be an integer."""
        return self.read(before).filter(build_key_filter(rows, self.order[0]))

    def _parts(self, before: float) -> tuple[Location | None, list[int]]:
        base_version = max(list_versions(self.spark, self.base.path), default=-1)
        batch_ids = [
            commit_id
            for commit_id in self.changes.commits()
            if base_version < commit_id < before
        ]
        return (
            self.base / f"version={base_version}" if base_version >= 0 else None
        ), batch_ids

    def _fold_before(self, batch_id: int) -> None:
        base, batch_ids = self._parts(batch_id)
        if len(batch_ids) < FEW_BATCHES or len(batch_ids) % FEW_BATCHES:
            return
        pending_bytes = sum(
            self.changes.commit_folder(commit_id).size() for commit_id in batch_ids
        )
        if (
            base is None
            or 4 * pending_bytes >= base.size()
            or len(batch_ids) >= MANY_BATCHES
        ):
            rows = (
                self.read(batch_id)
                .repartitionByRange(*self.order)
                .sortWithinPartitions(*self.order)
            )
            with staged(self.base, f"version={batch_ids[-1]}") as folder:
                rows.write.mode("append").options(**SMALL_PAGE_OPTIONS).parquet(
                    folder.path
                )
