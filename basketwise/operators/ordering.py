"""Ranking, row numbering and running totals that avoid shuffling a whole table or key to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from basketwise.session import shuffle_partitions
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.scratch import materialize

# ``monotonically_increasing_id`` counts up from the partition id shifted left by this many bits.
PARTITION_SHIFT = 33


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    k: Column | int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For a constant ``k``, Spark limits each group to ``k`` rows before the shuffle, so large groups don't cause skew.
    """
    ranked = df.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(output_col) <= k)


def first_rows(df: DataFrame, order: Sequence[str], k: int) -> DataFrame:
    """Return a single row whose ``rows`` column holds the first ``k`` rows in ascending ``order``, as structs."""
    row_struct = struct(*order, *(name for name in df.columns if name not in order))
    return (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given order, which must have no ties.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(ordered.withColumn("_slot", monotonically_increasing_id()))
    indexed = indexed.withColumn("_part", shiftright("_slot", PARTITION_SHIFT))

    # Safe to collect: one row per partition, regardless of table size.
    partition_sizes = sorted(indexed.groupBy("_part").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets = [
        (part, start - (part << PARTITION_SHIFT))
        for (part, _), start in zip(partition_sizes, starts, strict=False)
    ]
    with_offsets = indexed.join(
        broadcast(
            create_small_dataframe(
                df.sparkSession, offsets, "_part bigint, _shift bigint"
            )
        ),
        "_part",
    )
    return with_offsets.select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_col)
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: str, sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add running sums per key, ordered by a numeric column. Keys and order must be non-null, with no ties in order.

    The order column is bucketed by quantile so that a key's rows are summed across multiple tasks. Each bucket's
    running sums are then offset by the totals of that key's preceding buckets.
    """
    n_buckets = 4 * shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    bucketizer = Bucketizer(
        splits=[-inf, *sorted({0.0, *quantiles}), inf],
        inputCol=order,
        outputCol="_stretch",
    )
    bucketed = bucketizer.transform(df.withColumns(dict(sum_exprs)))
    bucket_keys = [*keys, "_stretch"]

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucketed.groupBy(bucket_keys).agg(
        *(F.sum(name).alias(name) for name in sum_exprs)
    )
    offsets = offsets.select(
        *bucket_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in sum_exprs
        ),
    )

    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns,
        *(
            (F.sum(name).over(running_window) + zeroifnull(f"_before_{name}")).alias(
                name
            )
            for name in sum_exprs
        ),
    )
