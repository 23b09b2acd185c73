"""Helpers for keying, joining and selecting documents whose ``doc_id`` may be null or duplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

from basketwise.llm.batches import BATCH_BYTES
from basketwise.operators.skew import join_lookup
from basketwise.session import matrix_fits_broadcast

# Maximum size, in 8-byte words, of a narrow row (a few ids and hashes) in a broadcast hash table.
NARROW_ROW_WORDS = 32
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes unless already configured, and return ``docs`` unchanged.

    An executor holds several off-heap copies of each task's batch.
    """
    conf = docs.sparkSession.conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    return docs


def long_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Build a null-safe join key from the id and text hash, which distinguishes texts that share an id."""
    return struct(long_id(), xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``key`` and nest all input columns in a ``doc`` struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("doc"))


def join_narrow(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ()
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with a few ids and hashes per key.

    Uses a broadcast join if the lookup table fits the session's broadcast threshold, and a shuffle join otherwise.
    If the join key may be skewed, set ``spread_by`` to the columns that distinguish rows with the same key.
    """
    if matrix_fits_broadcast(
        lookup_df.sparkSession, lookup_df.count(), NARROW_ROW_WORDS
    ):
        return df.join(broadcast(lookup_df), on, how)
    return (
        join_lookup(df, lookup_df, on, how, spread_by=spread_by)
        if spread_by
        else df.join(lookup_df, on, how)
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
