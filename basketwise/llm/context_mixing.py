"""A byte-level language model using online logistic context mixing. See ``bit_predictor`` for the numerical core.

Text is normalized to its words, with A-Z lowercased, joined by single spaces and terminated by a newline.

Training counts every event of every training text in a Spark aggregation, and sums those counts into the predictors'
table. The mixers and the adaptive probability map (APM) are then trained by gradient descent over the events in random
order. This runs on fixed-size shards whose results are averaged, so it uses all data regardless of input partitioning.

Scoring computes each document's code length from its first byte. A per-document final mixer combines the mixer and
APM logits, and keeps adapting to the bytes scored so far. No learned state carries over between documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from basketwise.functions.hashing import hash_bucket
from basketwise.llm.array_sums import PAGE_SCHEMA, array_to_pages, sum_pages
from basketwise.llm.batches import flatten_bytes, iter_sorted_groups, iter_text_blocks
from basketwise.llm.bit_predictor import (
    N_PREDICTIONS,
    MixingSettings,
    counter_indices,
    extract_events,
    predict_bits,
    descent_direction,
    initial_parameters,
)
from basketwise.llm.rows import limit_arrow_batch_size, text_bytes
from basketwise.llm.tallies import merge_partial_counts
from basketwise.llm.words import GOLDEN_GAMMA, Words
from basketwise.sources.scratch import materialize, scratch_scope

END_MARKER = b"\n"
BLOCK_BYTES = 2**20
FEWEST_TABLE_BITS, ENTRIES_PER_EVENT = 18, 8
SHARD_EVENTS = 200_000
EVENTS_PER_STEP = 256
EVENTS_PER_BATCH = 1024
COHORT_BYTES = 2**14
CACHE_BITS = 19
# Cached logits are quantized to 16-bit multiples of this unit.
LOG_ODDS_UNIT = np.float32(2**-10)
MAX_LOG_ODDS = 30
MAX_ADAPTATION_STEP = 0.02


@dataclass(frozen=True)
class MixingModel:
    counters: np.ndarray
    parameters: np.ndarray
    settings: MixingSettings


@scratch_scope()
def fit_mixing(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> MixingModel:
    """Train a model on the full text of every row. Empty input gives a uniform model of 8 bits per byte."""
    texts = limit_arrow_batch_size(docs).select(text_bytes())
    partial_counts = texts.mapInArrow(
        partial(_count_events, order=settings.orders[-1]), "event bigint, n bigint"
    )
    event_counts = materialize(
        partial_counts.groupBy("event").agg(F.sum("n").alias("n"))
    )
    n_events, n_bytes = event_counts.agg(count("*"), F.sum("n")).first()
    needed_bits = max(FEWEST_TABLE_BITS, (ENTRIES_PER_EVENT * n_events).bit_length())
    settings, initial = replace(
        settings, table_bits=min(settings.table_bits, needed_bits)
    ), initial_parameters(settings)
    if not n_events:
        return MixingModel(np.zeros(settings.n_counters, np.float32), initial, settings)

    n_shards = ceil(n_events / SHARD_EVENTS)
    shards = event_counts.withColumn(
        "shard", hash_bucket(n_shards, "event")
    ).repartitionById(n_shards, "shard")
    counters = sum_pages(
        shards.mapInArrow(
            partial(_build_counter_table, settings=settings), PAGE_SCHEMA
        ),
        settings.n_counters,
    )
    broadcast_counters = docs.sparkSession.sparkContext.broadcast(counters)
    train = partial(
        _train_shard,
        counters=broadcast_counters,
        settings=settings,
        mean_count=n_bytes / n_events,
    )
    totals = sum_pages(
        shards.sortWithinPartitions("shard", "event").mapInArrow(train, PAGE_SCHEMA),
        2 * len(initial),
    )
    broadcast_counters.destroy()
    weighted_deltas, grad_sq_sum = totals.reshape(2, -1)
    return MixingModel(
        counters,
        initial + weighted_deltas / np.maximum(grad_sq_sum, np.float32(1e-9)),
        settings,
    )


def to_model_input(words: pa.ListArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized text bytes and offsets, padding each text with ``order`` newlines as initial context."""
    return flatten_bytes(
        pc.binary_join_element_wise(
            END_MARKER * order, pc.binary_join(words, b" "), END_MARKER, b""
        )
    )


class CodeLengthEstimator:
    """Estimates document code lengths in bits. Logits of recent events are cached, since most events recur."""

    def __init__(self, model: MixingModel):
        self.model = model
        self.events = np.zeros(2**CACHE_BITS, np.uint64)
        self.opinions = np.zeros((2**CACHE_BITS, N_PREDICTIONS * 8), np.int16)
        self.opinions[0] = self._forecast(self.events[:1])

    def measure(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and size in bytes, both including the end marker."""
        settings = self.model.settings
        data, offsets = to_model_input(words, settings.orders[-1])
        lengths = np.diff(offsets) - settings.orders[-1]
        bits = np.zeros(len(words))
        # Batch texts of similar length and score them in lockstep.
        by_length = np.argsort(-lengths)
        batch_size = max(1, COHORT_BYTES // settings.adaptation_bytes)
        for start in range(0, len(words), batch_size):
            batch_indices = by_length[start : start + batch_size]
            bits[batch_indices] = self._code(
                data, offsets[batch_indices], lengths[batch_indices]
            ) / log(2)
        return bits, lengths

    def _code(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each text's code length in nats. Texts must be sorted by descending length."""
        rate = LOG_ODDS_UNIT * self.model.settings.adaptation_rate
        weights = np.full(
            (len(starts), N_PREDICTIONS, 1), 1 / N_PREDICTIONS, np.float32
        )
        losses = np.zeros(len(starts))
        for logits, in_bounds in self._strides(data, starts, lengths):
            n = len(logits)
            odds_against = np.exp(
                (logits @ (weights[:n] * -LOG_ODDS_UNIT)).clip(
                    -MAX_LOG_ODDS, MAX_LOG_ODDS
                )
            ).reshape(n, -1, 8)
            odds_against[~in_bounds] = 0
            inverse_probs = odds_against + 1
            losses[:n] += np.log(inverse_probs).reshape(n, -1).sum(axis=1)
            direction = (odds_against / inverse_probs).reshape(n, 1, -1) @ logits
            weights[:n] += (direction.reshape(n, -1, 1) * rate).clip(
                -MAX_ADAPTATION_STEP, MAX_ADAPTATION_STEP
            )
        return losses

    def _strides(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield logits for the next stride of each unfinished text, with a mask of the in-bounds bytes.

        As fewer texts remain, more strides are prefetched per lookup.
        """
        order = self.model.settings.orders[-1]
        stride = self.model.settings.adaptation_bytes
        offset = 0
        while n := np.count_nonzero(lengths > offset):
            lookahead = stride * min(
                max(1, COHORT_BYTES // (n * stride)),
                ceil((lengths[0] - offset) / stride),
            )
            in_bounds = np.arange(offset, offset + lookahead) < lengths[:n, None]
            chunk = data.take(
                starts[:n, None] + np.arange(offset, offset + order + lookahead),
                mode="clip",
            )
            logits = self._recall(
                (extract_events(chunk, order) * in_bounds).ravel()
            ).reshape(n, lookahead, -1)
            for start in range(0, lookahead, stride):
                window = np.s_[
                    : np.count_nonzero(in_bounds[:, start]), start : start + stride
                ]
                yield logits[window].astype(np.float32).reshape(
                    -1, 8 * stride, N_PREDICTIONS
                ), in_bounds[window]
            offset += lookahead

    def _recall(self, events: np.ndarray) -> np.ndarray:
        slots = (events * GOLDEN_GAMMA >> (64 - CACHE_BITS)).view(np.int64)
        logits = self.opinions.take(slots, axis=0)
        cache_misses = np.flatnonzero(self.events.take(slots) != events)
        for start in range(0, len(cache_misses), EVENTS_PER_BATCH):
            batch_indices = cache_misses[start : start + EVENTS_PER_BATCH]
            logits[batch_indices] = self._forecast(events[batch_indices])
        to_cache = cache_misses[np.unique(slots[cache_misses], return_index=True)[1]]
        self.events[slots[to_cache]], self.opinions[slots[to_cache]] = (
            events[to_cache],
            logits[to_cache],
        )
        return logits

    def _forecast(self, events: np.ndarray) -> np.ndarray:
        predictions = predict_bits(
            events, self.model.counters, self.model.parameters, self.model.settings
        )
        return np.rint(
            predictions.opinions.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS) / LOG_ODDS_UNIT
        ).reshape(len(events), -1)


def _count_events(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            data, offsets = to_model_input(Words.split(block["text"]).as_lists(), order)
            is_target = np.ones(len(data), bool)
            is_target[offsets[:-1, None] + np.arange(order)] = False
            for start in range(order, len(data), BLOCK_BYTES):
                stop = start + BLOCK_BYTES
                events = extract_events(data[start - order : stop], order)[
                    is_target[start:stop]
                ]
                yield pa.record_batch(
                    list(np.unique(events.view(np.int64), return_counts=True)),
                    ["event", "n"],
                )

    return merge_partial_counts(iter_partial_counts())


def _build_counter_table(
    batches: Iterable[pa.RecordBatch], settings: MixingSettings
) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(settings.n_counters, np.int64)
    for batch in batches:
        counts = np.repeat(batch["n"].to_numpy(), 8)
        for indices in counter_indices(
            batch["event"].to_numpy().view(np.uint64), settings
        ):
            np.add.at(counters, indices, counts)
    return array_to_pages(counters)


def _train_shard(
    batches: Iterable[pa.RecordBatch],
    counters: Broadcast,
    settings: MixingSettings,
    mean_count: float,
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on each shard. Yield parameter deltas weighted by their squared-gradient sums, then those sums."""
    for shard in iter_sorted_groups(batches, "shard"):
        events = shard["event"].to_numpy().view(np.uint64)
        counts = shard["n"].to_numpy()
        # Split a frequent event's count across repeated samples, so that no single step dominates.
        n_repeats = np.ceil(counts / counts.mean()).astype(np.int64)
        sample_indices = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(events)), n_repeats)
        )
        sample_weights = counts / n_repeats / mean_count
        initial = initial_parameters(settings)
        parameters = initial.copy()
        grad_sq_sum = np.zeros(len(initial))
        for minibatch in np.array_split(
            sample_indices, ceil(len(sample_indices) / EVENTS_PER_STEP)
        ):
            predictions = predict_bits(
                events[minibatch], counters.value, parameters, settings, counted=True
            )
            direction = descent_direction(
                predictions, sample_weights[minibatch], len(parameters)
            )
            grad_sq_sum += direction**2
            parameters += (
                settings.learning_rate * direction / np.sqrt(grad_sq_sum + 1e-2)
            )
        yield from array_to_pages(
            np.concatenate([(parameters - initial) * grad_sq_sum, grad_sq_sum])
        )
