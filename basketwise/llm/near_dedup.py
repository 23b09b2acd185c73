"""Near-duplicate detection using fast similarity sketches, LSH banding and exact Jaccard verification.

1. Sketch every document in a single scan. Documents with identical shingle sets collapse into one node.
2. Bucket nodes whose sketches match on an entire band, then connect those with enough matching bins overall into
   candidate clusters (families). This filters out texts that merely quote the same passage.
3. Recompute full shingle sets for candidate cluster members only, and verify each edge against them.

Buckets and clusters of any size are processed in bounded tiles (see ``linking``), without capping or sampling.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from basketwise.functions.hashing import every_bucket
from basketwise.llm.batches import to_binary_array, flatten_bytes, iter_text_blocks
from basketwise.llm.linking import link_groups
from basketwise.llm.rows import (
    limit_arrow_batch_size,
    join_narrow,
    with_row_key,
    row_key,
    text_bytes,
)
from basketwise.llm.similarity_sketch import ShingleSets, compute_sketches
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize, materialize_and_release

BLOCK_BYTES = 2**18
SCREEN_DEVIATIONS = 5
CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    shingle_words: number of words per shingle
    percent: minimum Jaccard similarity, as a percentage, for two documents to be linked
    bands, band_rows: the sketch has bands * band_rows bins. With the defaults, the false negative rate is about
        3 in a million at exactly 75% similarity, and about 5 in a billion at 80%.
    tile_nodes, tile_shingles: approximate number of documents and shingles on each side of a comparison
    chunk_nodes: approximate number of nodes per chunk in the initial linear pass over a large group
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 1
    tile_nodes: int = 1024
    tile_shingles: int = 2**19
    chunk_nodes: int = 128

    @property
    def n_bins(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """Minimum number of matching bins for a candidate pair. Below this, a true match is extremely unlikely."""
        threshold = self.percent / 100
        return self.n_bins * threshold - SCREEN_DEVIATIONS * sqrt(
            self.n_bins * threshold * (1 - threshold)
        )


def mark_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Text is split on ASCII whitespace, with A-Z lowercased. Texts with no words are never linked. Rows with duplicate
    ids are each compared by their own text. ``component_id`` is the smallest id in the row's connected component, and
    is null only if all ids in the component are null. ``kept`` is true when the row's id equals its ``component_id``.
    """
    rows = materialize_and_release(partial(_assign_component_keys, docs, settings))
    component_id = coalesce("first.doc_id", "key.doc_id")
    return rows.select(
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, unchanged. Rows with no words are always kept."""

    def find_duplicate_keys() -> DataFrame:
        rows = _assign_component_keys(docs, settings).filter(col("n_shingles") > 0)
        key_counts = rows.groupBy(
            "key", (col("key") == col("first")).alias("stays")
        ).count()
        return key_counts.filter(~col("stays") | (col("count") > 1))

    duplicate_keys = materialize_and_release(find_duplicate_keys)
    deduped = join_narrow(with_row_key(docs), duplicate_keys, "key", "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        deduped = deduped.union(
            join_narrow(with_row_key(docs), tied_keys, "key", "left_semi")
            .groupBy("key")
            .agg(first("doc"))
        )
    return deduped.select("doc.*")


def sketches_agree(left: pa.Array, right: pa.Array, least: float) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) sketch pairs with at least ``least`` matching bins."""
    left_bins, right_bins = (
        flatten_bytes(side)[0].reshape(len(side), -1) for side in (left, right)
    )
    step = max(1, CELLS_PER_BATCH // right_bins.size)
    chunks = (
        left_bins[start : start + step, None] == right_bins
        for start in range(0, len(left_bins), step)
    )
    return np.vstack(
        [
            np.bitwise_count(np.packbits(matches, axis=2)).sum(axis=2) >= least
            for matches in chunks
        ]
    )


def sets_overlap(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """Return a boolean matrix of set pairs with Jaccard similarity of at least ``percent``, compared as integers."""
    data, offsets = flatten_bytes(pa.concat_arrays([left, right]))
    sizes = np.diff(offsets) // 8
    order = np.argsort(data.view(np.uint64))
    shingles = data.view(np.uint64)[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]

    # Build a binary matrix with one column per shingle found on both sides. The product gives the intersection sizes.
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    shared = (np.minimum.reduceat(set_ids, starts) < len(left)) & (
        np.maximum.reduceat(set_ids, starts) >= len(left)
    )
    set_counts = np.diff(starts, append=len(set_ids))
    n_shared = np.count_nonzero(shared)
    set_ids = set_ids[np.repeat(shared, set_counts)]
    columns = np.repeat(np.arange(n_shared), set_counts[shared])
    intersections = np.zeros((len(left), len(right)), np.int64)
    step = max(1, min(n_shared, CELLS_PER_BATCH // len(sizes)))
    for start in range(0, n_shared, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((len(sizes), step), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
            np.int64
        )
    return 100 * intersections >= percent * (
        sizes[: len(left), None] + sizes[len(left) :] - intersections
    )


def _assign_component_keys(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first`` (its component's smallest key, or null if no words)."""
    texts = limit_arrow_batch_size(docs).select(row_key(), text_bytes())
    schema = "key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, set_id binary, payload binary"
    sketches = texts.mapInArrow(partial(_sketch_blocks, settings=settings), schema)
    rows = materialize(sketches.withColumn("row", monotonically_increasing_id()))
    nodes = materialize(_distinct_sets(rows))

    prefilter = partial(sketches_agree, least=settings.least_agreement)
    candidates = _bucket_members(nodes, settings)
    clusters = link_groups(
        candidates, nodes.select("node", "payload"), prefilter, settings.chunk_nodes
    )
    members = _family_members(clusters, nodes, settings)
    verify = partial(sets_overlap, percent=settings.percent)
    components = link_groups(
        members,
        _build_shingle_sets(texts, members, settings),
        verify,
        settings.chunk_nodes,
    )

    set_roots = nodes.join(components, "node", "left").select(
        "set_id", "rank", coalesce("root", "node").alias("root")
    )
    set_roots = materialize(set_roots)
    min_keys = set_roots.groupBy("root").agg(F.min("rank")["key"].alias("first"))
    component_keys = join_lookup(
        set_roots, min_keys, "root", spread_by=["set_id"]
    ).select("set_id", "first")
    return join_lookup(
        rows, component_keys, "set_id", "left", spread_by=["row"]
    ).select("key", "n_shingles", "first")


def _sketch_blocks(
    batches: Iterable[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        sets = ShingleSets.of(block["text"], settings.shingle_words)
        # One byte per bin is enough: collisions can add false positives but never cause false negatives.
        bins = compute_sketches(sets, settings.n_bins, settings.seed).astype(np.uint8)
        yield pa.record_batch(
            {
                "key": block["key"],
                "n_shingles": sets.sizes,
                "set_id": [
                    xxhash.xxh3_128_digest(shingles) for shingles in sets.each()
                ],
                "payload": to_binary_array(
                    bins.ravel(), np.arange(len(bins) + 1) * settings.n_bins
                ),
            }
        )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set, with the minimum ``rank`` of its rows (by id, nulls last)."""
    rank = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    by_set = rows.filter(col("n_shingles") > 0).groupBy("set_id", "n_shingles")
    return by_set.agg(
        F.min("row").alias("node"),
        F.min(rank).alias("rank"),
        first("payload").alias("payload"),
    )


def _bucket_members(nodes: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the members of LSH buckets with multiple nodes, deduplicating buckets with identical membership."""
    band = col("payload").substr(
        col("band") * settings.band_rows + 1, lit(settings.band_rows)
    )
    banded = nodes.select("node", "payload", every_bucket(settings.bands).alias("band"))
    bucketed = banded.select("node", xxhash64("band", band).alias("group"))
    buckets = bucketed.groupBy("group").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("who")
    )
    distinct_buckets = (
        buckets.filter(col("size") > 1)
        .groupBy("size", "who")
        .agg(F.min("group").alias("group"))
    )
    sizes = materialize(
        distinct_buckets.select("group", col("size").alias("group_size"))
    )
    members = materialize(join_narrow(bucketed, sizes, "group", spread_by=["node"]))
    load = lit(1 / settings.tile_nodes)
    return members.withColumns(
        {"load": load, "group_load": col("group_size") / settings.tile_nodes}
    )


def _family_members(
    clusters: DataFrame, nodes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    membership = clusters.union(
        clusters.select("root", "root").distinct()
    ).withColumnRenamed("root", "group")
    load = greatest(
        col("n_shingles") / settings.tile_shingles, lit(1 / settings.tile_nodes)
    )
    members = join_narrow(
        nodes.select("node", "rank.key", load.alias("load")),
        materialize(membership),
        "node",
    )
    totals = members.groupBy("group").agg(
        count("*").alias("group_size"), F.sum("load").alias("group_load")
    )
    return materialize(
        join_narrow(members, materialize(totals), "group", spread_by=["node"])
    )


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            sets = ShingleSets.of(block["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "node": block["node"],
                    "payload": to_binary_array(sets.hashes, sets.offsets),
                }
            )

    member_texts = (
        join_narrow(texts, members.select("key", "node"), "key")
        .select("node", "text")
        .distinct()
    )
    return materialize(
        member_texts.mapInArrow(compute_shingles, "node bigint, payload binary")
    )
