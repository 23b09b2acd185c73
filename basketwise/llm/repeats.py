"""Salt rows with identical id and text so that large duplicate groups can be distributed across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence, sqrt, struct

from basketwise.llm.rows import join_narrow
from basketwise.session import shuffle_partitions
from basketwise.sources.scratch import materialize

MAX_IDENTICAL_ROWS = 16


def salt_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a salt ``copy``, such that at most ``MAX_IDENTICAL_ROWS`` rows share all three.

    Hashing can't separate identical rows, and a random salt would change on task retry. Instead, rows whose id
    (including null) exceeds the limit are counted per text and regenerated as numbered copies. Other rows get salt 0.
    """
    keyed_df = docs.withColumn("name", struct("doc_id"))
    default_salt = lit(0).cast("bigint").alias("copy")
    hot_keys_df = materialize(
        keyed_df.groupBy("name")
        .count()
        .filter(col("count") > MAX_IDENTICAL_ROWS)
        .select("name")
    )
    if hot_keys_df.isEmpty():
        return docs.select("doc_id", "text", default_salt)
    cold_df, hot_df = (
        join_narrow(keyed_df, hot_keys_df, "name", how, spread_by=["text"])
        for how in ("anti", "semi")
    )
    return cold_df.select("doc_id", "text", default_salt).union(
        _explode_copies(hot_df.groupBy("doc_id", "text").count())
    )


def _explode_copies(counts_df: DataFrame) -> DataFrame:
    """Explode each row into ``count`` numbered copies, in chunks that are repartitioned first to avoid skew."""
    chunk_size = ceil(sqrt("count"))
    last_index = col("count") - 1
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), last_index, chunk_size))
    )
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(counts_df.sparkSession), "doc_id", "text", "first"
    )
    copy_indices = sequence("first", least(col("first") + chunk_size - 1, last_index))
    return repartitioned_df.select(
        "doc_id", "text", explode(copy_indices).alias("copy")
    )
