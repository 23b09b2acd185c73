"""A factorisation machine for document quality classification.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of those vectors
(Rendle, "Factorization Machines", 2010). The sum over all pairs is half of "the square of the sum minus the sum of
the squares", so scoring is linear in the number of features.

Training runs on a bounded, sharded sample of the labelled rows, averaging the shard models after each round. Scoring
is a single pass over the corpus with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    col,
    lit,
    log2,
    rint,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from basketwise.functions.hashing import hash_bucket
from basketwise.llm.array_sums import PAGE_SCHEMA, array_to_pages, sum_pages
from basketwise.llm.batches import (
    to_binary_array,
    flatten_bytes,
    iter_sorted_groups,
    iter_text_blocks,
)
from basketwise.llm.quality_features import FIRST_WORD, SparseRows, extract_features
from basketwise.llm.rows import limit_arrow_batch_size, join_narrow, long_id, text_bytes
from basketwise.sources.scratch import checkpoint, materialize, scratch_scope

BLOCK_BYTES = 2**18
SHARD_ROWS = 2500
BATCH_ROWS = 32
MIN_STEPS = 60
INIT_SCALE = 0.01
# Initial sum of squared gradients for AdaGrad. Keeps the update small for a word seen only once.
INITIAL_ACCUMULATOR = 0.01


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters.

    metadata: additional feature columns; numeric values are bucketed on a log scale and nulls are treated as missing
    word_bits: words are hashed into 2 ** word_bits features
    rank: dimension of the latent vectors
    max_labelled: maximum number of labelled training rows, sampled by a hash of their id
    rounds: number of passes over the sample
    """

    metadata: tuple[str, ...] = ()
    word_bits: int = 16
    rank: int = 4
    max_labelled: int = 20_000
    rounds: int = 4
    learning_rate: float = 0.2
    penalty: float = 1e-3
    seed: int = 1


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with one parameter row per feature: its weight followed by its latent vector.

    No bias term is needed because every text statistic is present for every document.
    """

    parameters: np.ndarray
    settings: QualitySettings


@scratch_scope()
def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (1 is good), joining labels to documents on ``doc_id``.

    Labels with a null id or value are ignored, and multiple labels for the same id are averaged. Documents are
    deduplicated by id. With no labelled documents, the model always predicts 0.5. The result is independent of input
    partitioning.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, settings))
    n_examples = sample.count()
    shape = (FIRST_WORD + 2**settings.word_bits, 1 + settings.rank)
    if not n_examples:
        return QualityModel(np.zeros(shape, np.float32), settings)
    shards = checkpoint(
        _build_training_examples(docs, sample, ceil(n_examples / SHARD_ROWS), settings)
    )
    parameters = (
        np.random.default_rng(settings.seed)
        .normal(0, INIT_SCALE, shape)
        .astype(np.float32)
    )
    for round_number in range(settings.rounds):
        train_round = partial(
            _train_shard, start=parameters, settings=settings, round_number=round_number
        )
        weighted_sum = sum_pages(
            shards.mapInArrow(train_round, PAGE_SCHEMA), parameters.size
        )
        parameters = weighted_sum.reshape(shape) / np.float32(n_examples)
    return QualityModel(parameters, settings)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of high quality) for every row, including empty texts."""
    return limit_arrow_batch_size(docs).select(
        long_id(), _score_column(docs, model).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return limit_arrow_batch_size(docs).filter(_score_column(docs, model) >= threshold)


def logits(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log-odds and its value-weighted parameter sums, which are reused for the gradient."""
    terms = parameters.take(rows.features, axis=0) * rows.values[:, None]
    sums, squares = (
        np.add.reduceat(part, rows.offsets[:-1]) for part in (terms, terms * terms)
    )
    return sums[:, 0] + (sums * sums - squares)[:, 1:].sum(axis=1) / 2, sums


def gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active feature indices and the gradient of the mean log loss with respect to their parameters."""
    log_odds, sums = logits(parameters, rows)
    lengths = np.diff(rows.offsets)
    grads = (
        np.repeat(sums, lengths, axis=0)
        - parameters[rows.features] * rows.values[:, None]
    )
    grads[:, 0] = 1
    grads *= (
        np.repeat(_sigmoid(log_odds) - labels, lengths) * rows.values / len(labels)
    )[:, None]
    features, inverse = np.unique(rows.features, return_inverse=True)
    return features, np.column_stack(
        [np.bincount(inverse, column) for column in grads.T]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds.astype(np.float64) / 2)) / 2


def _hash_metadata(docs: DataFrame, settings: QualitySettings) -> Column:
    def hash_field(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log2(1 + F.abs(value.cast("double"))))
        return when(value.isNotNull(), xxhash64(lit(name), value))

    return array_compact(
        array(*map(hash_field, settings.metadata)).cast("array<bigint>")
    ).alias("metadata")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    valid_labels = labels.select(long_id(), col("quality").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched = mean_labels.join(docs.select(long_id()).distinct(), "doc_id")
    hashed = matched.withColumn("lot", xxhash64(lit(settings.seed), "doc_id"))
    return hashed.orderBy("lot").limit(settings.max_labelled)


def _build_training_examples(
    docs: DataFrame, sample: DataFrame, n_shards: int, settings: QualitySettings
) -> DataFrame:
    """Extract features for the sampled documents, with one partition per shard."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            rows = extract_features(
                block["text"], block["metadata"], settings.word_bits
            )
            features, values = (
                to_binary_array(part, rows.offsets)
                for part in (rows.features, rows.values)
            )
            yield block.select(["shard", "label"]).append_column(
                "features", features
            ).append_column("values", values)

    content = struct(text_bytes(), _hash_metadata(docs, settings))
    inputs = limit_arrow_batch_size(docs).select(long_id(), content.alias("input"))
    labelled = (
        join_narrow(inputs, sample, "doc_id")
        .groupBy("lot", "label")
        .agg(F.max("input").alias("input"))
    )
    sharded = labelled.withColumn(
        "shard", hash_bucket(n_shards, "lot")
    ).repartitionById(n_shards, "shard")
    sorted_shards = sharded.sortWithinPartitions("shard", "lot").select(
        "shard", "label", "input.*"
    )
    return sorted_shards.mapInArrow(
        featurize, "shard int, label double, features binary, values binary"
    )


def _train_shard(
    batches: Iterable[pa.RecordBatch],
    start: np.ndarray,
    settings: QualitySettings,
    round_number: int,
) -> Iterator[pa.RecordBatch]:
    """Run one round of AdaGrad on each shard and yield its parameters, weighted by its row count."""
    for shard in iter_sorted_groups(batches, "shard"):
        features, offsets = flatten_bytes(shard["features"])
        rows = SparseRows(
            features.view(np.int32),
            flatten_bytes(shard["values"])[0].view(np.float32),
            offsets // 4,
        )
        labels = shard["label"].to_numpy()
        parameters = start.copy()
        accumulator = np.full_like(start, INITIAL_ACCUMULATOR)
        n_steps = max(MIN_STEPS, ceil(len(labels) / BATCH_ROWS))
        order = np.random.default_rng([settings.seed, round_number]).permutation(
            n_steps * BATCH_ROWS
        ) % len(labels)
        for step, batch in enumerate(order.reshape(n_steps, -1)):
            learning_rate = settings.learning_rate * (
                1 - (round_number + step / n_steps) / settings.rounds
            )
            active_features, grads = gradient(
                parameters, rows.take(batch), labels[batch]
            )
            grads += settings.penalty * parameters[active_features]
            accumulator[active_features] += grads**2
            parameters[active_features] -= (
                learning_rate * grads / np.sqrt(accumulator[active_features])
            )
        yield from array_to_pages(parameters.ravel() * np.float64(len(labels)))


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("double")
    def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(
            [pa.record_batch({"text": texts, "metadata": metadata})], BLOCK_BYTES
        )
        rows = (
            extract_features(block["text"], block["metadata"], model.settings.word_bits)
            for block in blocks
        )
        return pa.array(
            np.concatenate(
                [[], *(_sigmoid(logits(model.parameters, batch)[0]) for batch in rows)]
            )
        )

    return quality(text_bytes(), _hash_metadata(docs, model.settings))
