"""Exact deduplication using Grace hash partitioning.

Records are written to a spill table and partitioned into buckets by text hash. A bucket within the memory budget is
loaded into an open-addressing hash table, which compares full texts; the hash only selects the slot. Records in
oversized buckets go to the next spill table and are repartitioned with a different hash, until every bucket fits.

Duplicates always hash to the same bucket, so each spill first merges them within a batch or a random bounded chunk.
Even a text that makes up a third of the corpus thus shrinks level by level, and no single task receives all its rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    xxhash64,
)

from basketwise.functions.hashing import hash_bucket
from basketwise.llm.batches import ROW_BYTES
from basketwise.llm.rows import limit_arrow_batch_size, join_narrow, long_id, text_bytes
from basketwise.sources.scratch import materialize

BUCKET_BYTES = 8 * 2**20
# A bucket fits at least this many records regardless of text length, so that every level makes progress.
MIN_RECORDS_PER_BUCKET = 8


class _Level(NamedTuple):
    spilled: DataFrame  # all records at this level, each pointing to its leader (representative row) in the level
    settled: DataFrame  # leaders whose bucket fit the memory budget, each pointing to the surviving row


def mark_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps the row with the largest
    id, with null ids ranked last. Identical rows all count towards ``group_size``, and only one of them is ``kept``.
    ``bucket_bytes`` limits the text held in one hash table and has no effect on the result.
    """
    resolved = None
    for level in reversed(
        list(_iter_dedup_levels(docs, sha2(text_bytes(), 256), bucket_bytes))
    ):
        leaders = (
            level.settled
            if resolved is None
            else level.settled.select(resolved.columns).union(resolved)
        )
        leader_lookup = leaders.select(
            col("row").alias("via"), "leader", "keep_id", "copies"
        )
        members = level.spilled.select(
            "row", "doc_id", "carried", col("leader").alias("via")
        )
        resolved = members.join(leader_lookup, "via").drop("via")
    return resolved.select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        (col("row") == col("leader")).alias("kept"),
        col("carried").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, unchanged, without joining back to the input."""
    # Keep the text out of the struct to avoid shuffling it twice; an empty placeholder records whether it was null.
    payload = struct("*").withField("text", substring("text", 1, 0))
    resolved = reduce(
        DataFrame.union,
        (level.settled for level in _iter_dedup_levels(docs, payload, bucket_bytes)),
    )
    restored = col("carried").withField(
        "text", concat("carried.text", col("text").cast("string"))
    )
    return (
        resolved.filter(col("row") == col("leader"))
        .select(restored.alias("doc"))
        .select("doc.*")
    )


def find_first_occurrences(
    texts: Sequence[bytes], hashes: Sequence[int], order: Sequence[int]
) -> np.ndarray:
    """Return the index of each text's first occurrence in ``order``, using linear probing at a load factor below 0.5."""
    n_slots = 2 * len(texts) + 1
    slots: list[int | None] = [None] * n_slots
    first_indices = np.empty(len(texts), np.int64)
    for index in order:
        slot = hashes[index] % n_slots
        while slots[slot] is not None and texts[slots[slot]] != texts[index]:
            slot = (slot + 1) % n_slots
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _iter_dedup_levels(
    docs: DataFrame, payload: Column, bucket_bytes: int
) -> Iterator[_Level]:
    # Row ids are generated in the task that writes them, so they stay consistent if the task is retried.
    records = (
        limit_arrow_batch_size(docs)
        .select(
            monotonically_increasing_id().alias("row"),
            long_id(),
            text_bytes(),
            payload.alias("carried"),
        )
        .withColumns(
            {
                "hash": xxhash64("text"),
                "weight": least(
                    length("text") + ROW_BYTES,
                    lit(bucket_bytes / MIN_RECORDS_PER_BUCKET),
                ),
                "leader": col("row"),
                "keep_id": col("doc_id"),
                "copies": lit(1).cast("bigint"),
            }
        )
    )
    merged = records.mapInArrow(
        lambda batches: map(_merge_copies, batches), records.schema.toNullable()
    )
    for depth in count(1):
        spilled = materialize(merged)
        leaders = spilled.filter(col("row") == col("leader"))
        total_bytes = leaders.agg(F.sum("weight")).first()[0] or 1
        bucketed = leaders.withColumn(
            "bucket", hash_bucket(ceil(2 * total_bytes / bucket_bytes), "hash")
        )
        bucket_sizes = bucketed.groupBy("bucket").agg(F.sum("weight").alias("load"))
        oversized = materialize(bucket_sizes.filter(col("load") > bucket_bytes))
        overflow_bytes = oversized.agg(F.sum("load")).first()[0]
        if not overflow_bytes:
            yield _Level(spilled, _merge_buckets(bucketed))
            return
        yield _Level(
            spilled,
            _merge_buckets(
                join_narrow(
                    bucketed, oversized, "bucket", "left_anti", spread_by=["row"]
                )
            ),
        )
        chunk_id = hash_bucket(
            ceil(2 * overflow_bytes / bucket_bytes), lit(depth), "row"
        )
        overflow = join_narrow(
            bucketed, oversized, "bucket", "left_semi", spread_by=["row"]
        )
        merged = _merge_buckets(
            overflow.withColumns(
                {"bucket": chunk_id, "hash": xxhash64(lit(depth), "text")}
            )
        )


def _merge_buckets(records: DataFrame) -> DataFrame:
    return (
        records.groupBy("bucket")
        .applyInArrow(_merge_copies, records.schema)
        .drop("bucket")
    )


def _merge_copies(records: pa.Table) -> pa.Table:
    """Point each record to its leader, the duplicate with the largest id. Only the leader retains its text."""
    order = pc.sort_indices(records, [("keep_id", "descending"), ("row", "ascending")])
    leaders = find_first_occurrences(
        records["text"].to_pylist(), records["hash"].to_pylist(), order.to_pylist()
    )
    group_sizes = np.zeros(len(records), np.int64)
    np.add.at(group_sizes, leaders, records["copies"].to_numpy())
    updated_columns = {
        "text": records["text"].take(
            pa.array(leaders, mask=leaders != np.arange(len(records)))
        ),
        "leader": records["row"].take(leaders),
        "keep_id": records["keep_id"].take(leaders),
        "copies": pa.array(group_sizes[leaders]),
    }
    for name, values in updated_columns.items():
        records = records.set_column(records.schema.get_field_index(name), name, values)
    return records
