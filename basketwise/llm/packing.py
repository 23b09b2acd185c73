"""Hierarchical packing of documents into training sequences of several lengths.

Documents are hash-partitioned into pools of bounded size, which also mixes their sources. Within each pool:

1. Split each document into as many full windows of the longest tier as possible, and route the remainder to the
   shortest tier that fits it.
2. Pack tiers from longest to shortest, placing the longest pieces first.
3. Fill the remaining space in each window with pieces from shorter tiers. If no whole piece fits, split the shortest
   piece and use its tail.
4. Group windows of the same tier and similar attention cost into steps, and balance each step across ranks to avoid
   stragglers.

Based on Yao et al., "Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, cycle
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline, octet_length
from pyspark.sql.pandas.types import to_arrow_schema

from basketwise.functions.hashing import hash_bucket
from basketwise.llm.batches import (
    ROW_BYTES,
    iter_bounded_batches,
    flatten_bytes,
    release_memory,
)
from basketwise.llm.repeats import salt_duplicates
from basketwise.llm.rows import limit_arrow_batch_size, long_id, text_or_empty
from basketwise.llm.tokens import Vocabulary, batch_encoder, encodable_text
from basketwise.sources.local import as_schema

# Each pool's sequence and step ids start at the pool id shifted left by this many bits.
POOL_SHIFT = 32
SEQUENCE_SCHEMA = (
    "sequence_id bigint, tier int, n_tokens int, step_id bigint, rank int, attention_cost bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing sequences and grouping them into training steps.

    tiers: context lengths, in ascending order
    max_padding: largest gap in a longest-tier window that is padded instead of filled by splitting a document
    step_tokens: tokens per training step, across all ranks
    ranks: number of devices per step
    pool_bytes: approximate size of the text in each pool; bounds memory use per task
    """

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    max_padding: int = 8
    step_tokens: int = 2**15
    ranks: int = 8
    pool_bytes: int = 8 * 2**20

    def __post_init__(self):
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.step_tokens < self.ranks * self.tiers[-1]:
            raise ValueError(
                "a step must hold a window of the longest tier for every rank"
            )


class Piece(NamedTuple):
    length: int
    doc: int
    start: int


class Window(NamedTuple):
    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per packed sequence, with its token ``ids`` (little-endian uint32) and source ``pieces``.

    Every input token belongs to exactly one piece. Empty or null text yields only the end token. Duplicate rows are
    packed once per occurrence, and spread across pools if there are many. Consumers must pad each sequence from
    ``n_tokens`` to ``tier``; only the longest tier ever needs padding. The result is independent of input partitioning
    and order.
    """
    total_bytes = (
        docs.agg(
            F.sum(octet_length(text_or_empty()).cast("bigint") + ROW_BYTES)
        ).first()[0]
        or 1
    )
    texts = salt_duplicates(
        limit_arrow_batch_size(docs).select(long_id(), encodable_text())
    )
    pooled = texts.withColumn(
        "pool", hash_bucket(ceil(total_bytes / settings.pool_bytes), *texts.columns)
    ).drop("copy")
    encoded = pooled.mapInArrow(
        batch_encoder(docs.sparkSession, vocabulary),
        "doc_id bigint, pool int, ids binary",
    )
    schema = to_arrow_schema(as_schema(SEQUENCE_SCHEMA))
    dtype = vocabulary.dtype

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from iter_bounded_batches(
            _pack_pool(pa.Table.from_batches(batches), dtype, settings), schema, "ids"
        )

    return encoded.groupBy("pool").applyInArrow(pack_pool, SEQUENCE_SCHEMA)


def as_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its slice of ``ids`` and their CRC-32 checksum."""
    ids = col("ids").substr(
        (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    pieces = sequences.select(
        "sequence_id", "tier", "step_id", "rank", "ids", inline("pieces")
    )
    position_columns = ["sequence_id", "offset", "tier", "step_id", "rank"]
    with_checksum = pieces.withColumn("ids", ids).withColumn("ids_crc32", crc32("ids"))
    return with_checksum.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_columns, "ids"
    )


def plan_windows(lengths: Sequence[int], settings: PackingSettings) -> list[Window]:
    """Bin-pack documents into windows by length. Only the last window's padding can exceed ``max_padding``."""
    max_tier = settings.tiers[-1]
    windows = [
        Window(max_tier, [Piece(max_tier, doc, start)])
        for doc, length in enumerate(lengths)
        for start in range(0, length - max_tier + 1, max_tier)
    ]
    # Sorting by length keeps each tier's pieces contiguous, with shorter tiers first.
    pending = sorted(
        Piece(n % max_tier, doc, n - n % max_tier)
        for doc, n in enumerate(lengths)
        if n % max_tier
    )
    while pending:
        tier = settings.tiers[bisect_left(settings.tiers, pending[-1].length)]
        pieces = _fill_window(
            tier, pending, settings.max_padding if tier == max_tier else 0
        )
        windows.append(
            Window(
                tier if sum(piece.length for piece in pieces) == tier else max_tier,
                pieces,
            )
        )
    return windows


def plan_steps(
    windows: Sequence[Window], settings: PackingSettings
) -> Iterator[list[tuple[int, Window]]]:
    """Group windows into single-tier steps of (rank, window) pairs. Each tier's last step may be incomplete."""
    snake_order = [*range(settings.ranks), *reversed(range(settings.ranks))]
    for tier in settings.tiers:
        by_cost = sorted(
            (w for w in windows if w.tier == tier),
            key=lambda window: -window.attention_cost,
        )
        windows_per_step = (
            settings.step_tokens // (tier * settings.ranks) * settings.ranks
        )
        for start in range(0, len(by_cost), windows_per_step):
            yield list(
                zip(cycle(snake_order), by_cost[start : start + windows_per_step])
            )


def _fill_window(capacity: int, pending: list[Piece], max_padding: int) -> list[Piece]:
    """Remove and return the pieces for one window, modifying ``pending`` in place."""
    pieces, remaining = [], capacity
    while n_fitting := bisect_left(pending, (remaining + 1,)):
        pieces.append(pending.pop(n_fitting - 1))
        remaining -= pieces[-1].length
    if pending and remaining > max_padding:
        length, doc, start = pending.pop(0)
        insort(pending, Piece(length - remaining, doc, start))
        pieces.append(Piece(remaining, doc, start + length - remaining))
    return pieces


def _pack_pool(
    pool: pa.Table, dtype: np.dtype, settings: PackingSettings
) -> Iterator[dict]:
    pool = pool.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    data, offsets = flatten_bytes(pool["ids"])
    documents = np.split(data.view(dtype), offsets[1:-1] // dtype.itemsize)
    doc_ids = pool["doc_id"].to_pylist()
    base_id = pool["pool"][0].as_py() << POOL_SHIFT
    sequence_ids = count(base_id)
    steps = plan_steps(
        plan_windows([len(ids) for ids in documents], settings), settings
    )
    for step_id, step in enumerate(steps, base_id):
        for rank, window in step:
            token_slices = [
                documents[doc][start : start + length]
                for length, doc, start in window.pieces
            ]
            *piece_offsets, n_tokens = accumulate(map(len, token_slices), initial=0)
            yield {
                "sequence_id": next(sequence_ids),
                "tier": window.tier,
                "n_tokens": n_tokens,
                "step_id": step_id,
                "rank": rank,
                "attention_cost": window.attention_cost,
                "ids": np.concatenate(token_slices, dtype="<u4").tobytes(),
                "pieces": [
                    (doc_ids[doc], start, length, len(documents[doc]), offset)
                    for (length, doc, start), offset in zip(
                        window.pieces, piece_offsets, strict=True
                    )
                ],
            }
