"""Skew-aware joins for data with hot keys, such as a shop's shared loyalty card or a best-selling product."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from basketwise.functions.hashing import hash_bucket, every_bucket
from basketwise.session import shuffle_partitions

# A key is hot if it has at least half the rows of an average shuffle partition.
# Salting splits it into buckets of about a quarter of a partition.
HOT_KEYS_PER_PARTITION, SALTS_PER_PARTITION = 2, 4
HOT_KEYS_PER_SKETCH = 200
SKETCH_COUNTERS = 10_000


def approx_top_k(column: Column | str, k: int) -> Column:
    """Aggregate the ``k`` most frequent values as ``(item, count)`` structs, using a fixed-size sketch.

    Counts are overestimated by at most 3.5 / ``SKETCH_COUNTERS`` of the total row count.
    """
    return call_function("approx_top_k", column, lit(k), lit(max(k, SKETCH_COUNTERS)))


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce scan partitions, since the single task that merges their sketches can't handle one per file block."""
    spark = df.sparkSession
    return df.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    keys_as_in: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key; ``how`` is inner, left, left_semi or left_anti.

    If either side is broadcastable, Spark picks the join strategy. Otherwise hot keys are salted by a hash of the
    ``spread_by`` columns, in proportion to their frequency, and only the lookup rows for those keys are replicated.
    Hot keys are detected in one scan of ``facts``, or of ``keys_as_in``, a cheaper DataFrame with the same join keys.
    ``n_partitions`` fixes the number of join tasks regardless of table sizes and session settings.
    """

    def shuffle(df: DataFrame, *cols: str) -> DataFrame:
        return df.repartition(n_partitions, *cols) if n_partitions else df

    keys = [on] if isinstance(on, str) else list(on)
    key_source = facts if keys_as_in is None else keys_as_in
    if is_broadcastable(lookup):
        return shuffle(facts, *spread_by).join(lookup, keys, how)
    hot_keys = (
        {}
        if is_broadcastable(key_source)
        else hot_key_hashes(key_source, keys, n_partitions)
    )
    if not hot_keys:
        return shuffle(facts, *keys).join(shuffle(lookup, *keys), keys, how)

    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    n_salts = coalesce(
        *(when(key_hash.isin(hashes), n) for n, hashes in hot_keys.items()), lit(1)
    )
    salted = facts.withColumn("_salt", hash_bucket(n_salts, *spread_by))
    replicas = lookup.withColumn("_salt", every_bucket(n_salts))
    return (
        shuffle(salted, *keys, "_salt")
        .join(shuffle(replicas, *keys, "_salt"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def filter_hot_key_candidates(
    df: DataFrame, keys: Sequence[str], threshold: int, n_rows: int
) -> DataFrame:
    """Keep all rows of keys with more than ``threshold`` of the ``n_rows`` rows, plus a few false-positive keys.

    Exact counts would shuffle one row per key per task. Instead, keys are hashed into buckets of about half the
    threshold, and only a bucket above the threshold can contain a hot key. Those buckets are broadcast, so the
    threshold should be high.
    """
    bucketed = df.withColumn(
        "_bin", hash_bucket(max(1, ceil(2 * n_rows / threshold)), *keys)
    )
    hot_buckets = bucketed.groupBy("_bin").count().filter(col("count") > threshold)
    return bucketed.join(broadcast(hot_buckets), "_bin", "left_semi").drop("_bin")


def hot_key_hashes(
    facts: DataFrame, keys: list[str], n_partitions: int | None = None
) -> dict[int, list[int]]:
    """Return hot key hashes grouped by salt count. The partition count bounds the total number of keys and salts.

    More partitions lower the hot key threshold, so keys are sharded across more sketches, each merged by its own task.
    """
    n_partitions = n_partitions or shuffle_partitions(facts.sparkSession)
    key_hash = xxhash64(*keys)
    max_hot_keys = HOT_KEYS_PER_PARTITION * n_partitions
    by_sketch = coalesce_for_sketching(facts).groupBy(
        pmod(key_hash, lit(ceil(max_hot_keys / HOT_KEYS_PER_SKETCH)))
    )
    sketches = by_sketch.agg(
        F.count("*"), approx_top_k(key_hash, 2 * HOT_KEYS_PER_SKETCH)
    ).collect()
    n_rows = sum(size for _, size, _ in sketches)
    hashes_by_salt_count = defaultdict(list)
    for key, count in (entry for _, _, top_keys in sketches for entry in top_keys):
        if count > 1 and count * max_hot_keys >= n_rows:
            hashes_by_salt_count[
                2 ** ceil(log2(SALTS_PER_PARTITION * n_partitions * count / n_rows))
            ].append(key)
    return hashes_by_salt_count
