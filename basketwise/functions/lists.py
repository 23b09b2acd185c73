"""Column expressions for arrays of product ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, size


def empty_id_array() -> Column:
    """Return an empty ``array<bigint>`` column."""
    return array().cast("array<bigint>")


def or_empty(ids: str) -> Column:
    """Replace null arrays with empty arrays, preserving the column name."""
    return coalesce(ids, empty_id_array()).alias(ids)


def slice_after(ids: str, index_col: str) -> Column:
    """Return the array elements after the zero-based position in ``index_col``."""
    return F.slice(ids, col(index_col) + 2, size(ids))
