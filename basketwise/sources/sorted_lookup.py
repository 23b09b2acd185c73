"""Key lookups on large Parquet tables using predicate pushdown and page skipping.

The table is sorted by an integer key and written with small pages. A batch's keys become a bounded number of range
predicates, which let Parquet skip row groups and pages. An outlier key costs one extra page, however distant it is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    expr,
    posexplode,
    shiftright,
)

from basketwise.sources.scratch import ScratchTable, materialize

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
MAX_RANGES = 256
SHIFTS = range(0, 64, 2)


class SortedLookup:
    """A lookup table sorted once by ``key``, for streams that read a few of its rows per micro-batch."""

    def __init__(self, rows: DataFrame, key: str):
        self.key = key
        self.rows = ScratchTable(rows.orderBy(key), options=SMALL_PAGE_OPTIONS).rows

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Materialize and return the rows whose keys appear in ``batch_df``."""
        keys = materialize(batch_df.select(self.key).distinct(), self.rows.sparkSession)
        return materialize(
            self.rows.filter(build_key_filter(keys, self.key)).join(
                keys, self.key, "left_semi"
            )
        )


def build_key_filter(batch_df: DataFrame, key: str) -> Column:
    """Build a predicate covering all non-null keys in ``batch_df``: exact for a few keys, otherwise wider ranges."""
    keys = batch_df.select(key).dropna()
    buckets = keys.select(
        posexplode(array(*(shiftright(key, shift) for shift in SHIFTS))).alias(
            "level", "cell"
        )
    )
    bucket_counts = (
        buckets.groupBy("level").agg(approx_count_distinct("cell")).collect()
    )
    shift = SHIFTS[
        min(
            (level for level, n_buckets in bucket_counts if n_buckets <= MAX_RANGES),
            default=0,
        )
    ]
    ranges = keys.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    return expr(
        _balanced_or(
            [
                f"(`{key}` >= {low}L AND `{key}` <= {high}L)"
                for _, low, high in sorted(ranges)
            ]
        )
    )


def _balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to avoid deep recursion in Spark and Parquet."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return (
        f"({_balanced_or(conditions[:middle])} OR {_balanced_or(conditions[middle:])})"
    )
