"""Link similar members of arbitrarily large candidate groups, without enumerating all pairs or losing connectivity.

Comparisons run in tiles of bounded size, and only a spanning forest of the resulting links is emitted.

1. Split each group into small random chunks, one tile per chunk. A few members are replicated to a second chunk to
   connect the chunks. For a group of true near-duplicates, this linear pass already links almost every member.
2. In groups with multiple chunks, compare the members outside the largest component with all other members.
   Members of the largest component are never compared with each other again.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from basketwise.functions.hashing import hash_bucket, every_bucket
from basketwise.llm.batches import iter_sorted_groups
from basketwise.llm.components import (
    LINK_SCHEMA,
    connected_components,
    contract_to_stars,
)
from basketwise.llm.rows import join_narrow
from basketwise.sources.scratch import materialize

EXTRA_ASSIGNMENT_INTERVAL = 8
LINKS_PER_FLUSH = 2**18

# Takes two arrays of member payloads and returns a boolean matrix marking the similar pairs.
SimilarityPredicate = Callable[[pa.Array, pa.Array], np.ndarray]


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    similar: SimilarityPredicate,
    chunk_size: int,
) -> DataFrame:
    """Return the connected components, as ``(node, root)``, of the graph linking similar nodes that share a group.

    members: a materialized table of ``group``, ``node``, ``load`` (the fraction of a tile the node occupies), and the
        group totals ``group_size`` and ``group_load``
    payloads: ``node`` and the ``payload`` passed to ``similar``
    chunk_size: target members per chunk in the first pass, subject to tile capacity; does not affect the result
    """
    n_chunks = greatest(ceil("group_load"), floor(col("group_size") / chunk_size))
    components = connected_components(
        _find_similar_links(_assign_within_chunks(members, n_chunks), payloads, similar)
    )
    multi_chunk_members = members.filter(n_chunks > 1)
    if multi_chunk_members.isEmpty():
        return components
    return connected_components(
        components.union(
            _find_similar_links(
                _assign_unlinked_nodes(multi_chunk_members, components, chunk_size),
                payloads,
                similar,
            )
        )
    )


def _assign_within_chunks(members: DataFrame, n_chunks: Column) -> DataFrame:
    primary, secondary = (
        hash_bucket(n_chunks, lit(seed), "group", "node") for seed in range(2)
    )
    is_replicated = (primary != secondary) & (
        hash_bucket(EXTRA_ASSIGNMENT_INTERVAL, "node") == 0
    )
    assignments = members.withColumn(
        "chunk",
        explode(
            when(is_replicated, array(primary, secondary)).otherwise(array(primary))
        ),
    )
    return _assign_to_tiles(assignments, col("chunk"), col("chunk"))


def _assign_unlinked_nodes(
    members: DataFrame, components: DataFrame, chunk_size: int
) -> DataFrame:
    """Assign tiles that compare unlinked nodes (those outside a group's largest component) with the whole group.

    Unlinked nodes fill the first chunks and the largest component fills the rest. Each chunk pair that includes an
    unlinked chunk forms a tile. Unlinked nodes are replicated to every chunk of the largest component, so it is split
    into smaller chunks only while its load exceeds that of the replicas.
    """
    with_roots = materialize(
        members.join(components, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    component_stats = with_roots.groupBy("group", "root").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    largest = F.max(struct("load", "root", "size"))
    unlinked_load = F.sum("load") - F.max("load")
    n_target_chunks = floor(
        least(largest["size"] / chunk_size, try_divide(largest["load"], unlinked_load))
    )
    chunk_plans = component_stats.groupBy("group").agg(
        largest["root"].alias("main_root"),
        greatest(ceil(largest["load"]), n_target_chunks).alias("n_main"),
        ceil(unlinked_load).alias("n_stray"),
    )
    with_plans = join_narrow(
        with_roots,
        materialize(chunk_plans.filter(col("n_stray") > 0)),
        "group",
        spread_by=["node"],
    )
    n_main_chunks = col("n_main")
    n_unlinked_chunks = col("n_stray")
    is_unlinked = col("root") != col("main_root")
    chunk = when(is_unlinked, hash_bucket(n_unlinked_chunks, "node")).otherwise(
        n_unlinked_chunks + hash_bucket(n_main_chunks, "node")
    )
    assignments = with_plans.withColumn(
        "partner",
        every_bucket(n_unlinked_chunks + when(is_unlinked, n_main_chunks).otherwise(0)),
    )
    return _assign_to_tiles(assignments, chunk, col("partner"))


def _assign_to_tiles(
    members: DataFrame, chunk: Column, other_chunk: Column
) -> DataFrame:
    tile = xxhash64("group", least(chunk, other_chunk), greatest(chunk, other_chunk))
    return members.select(
        tile.alias("tile"), "node", (chunk > other_chunk).alias("across")
    )


def _find_similar_links(
    assignments: DataFrame, payloads: DataFrame, similar: SimilarityPredicate
) -> DataFrame:
    with_payloads = join_narrow(payloads, materialize(assignments), "node")
    tiles = with_payloads.repartition("tile").sortWithinPartitions("tile", "across")
    return tiles.mapInArrow(partial(_link_tiles, similar=similar), LINK_SCHEMA)


def _link_tiles(
    batches: Iterable[pa.RecordBatch], similar: SimilarityPredicate
) -> Iterator[pa.RecordBatch]:
    """Compare the two sides of each tile; a tile with one side is compared with itself."""
    link_buffer, n_buffered = [], 0
    for tile in iter_sorted_groups(batches, "tile"):
        n_left = tile["across"].false_count
        left, right = (
            (tile[:n_left], tile[n_left:]) if 0 < n_left < len(tile) else (tile, tile)
        )
        is_similar = similar(left["payload"], right["payload"])
        rows, columns = np.nonzero(
            np.triu(is_similar, 1) if left is right else is_similar
        )
        link_buffer.append(
            np.stack([left["node"].to_numpy()[rows], right["node"].to_numpy()[columns]])
        )
        n_buffered += 1 + len(rows)
        if n_buffered >= LINKS_PER_FLUSH:
            yield contract_to_stars(*np.hstack(link_buffer))
            link_buffer, n_buffered = [], 0
    if link_buffer:
        yield contract_to_stars(*np.hstack(link_buffer))
