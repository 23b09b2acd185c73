"""Sparse features for the quality classifier: hashed words, structural text statistics and metadata."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketwise.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
)
from basketwise.llm.words import GOLDEN_GAMMA, Words, sorted_distinct

# Each statistic in [0, 1] is interpolated between its two nearest knots, so the model can learn nonlinear effects.
N_KNOTS = 9
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
# Unlisted bytes, such as | # $ and control characters, map to a final catch-all class.
CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(BYTE_CLASSES) if byte in members),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)
N_CLASSES = len(BYTE_CLASSES) + 1
N_WORD_STATISTICS = 7
N_STATISTICS = N_CLASSES + N_WORD_STATISTICS
N_METADATA_BUCKETS = 1024
FIRST_METADATA = N_STATISTICS * N_KNOTS
FIRST_WORD = FIRST_METADATA + N_METADATA_BUCKETS
# Feature value for each statistic or metadata field, relative to word features with unit L2 norm.
FIELD_VALUE = 0.5
# The row index is packed above this many bits of the word hash, so words can be sorted or counted per row.
ROW_INDEX_SHIFT = 44


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format: feature indices, values and row offsets. Rows are never empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indices = np.repeat(self.offsets[rows], lengths) + positions_within_runs(
            lengths
        )
        return SparseRows(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )


def extract_features(
    texts: pa.Array, metadata: pa.ListArray, word_bits: int
) -> SparseRows:
    """Extract sparse features from complete texts. ``metadata`` holds the hashed metadata fields for each text."""
    words = Words.split(texts)
    hashes = words.hashes()
    row_prefixes = words.owners.view(np.uint64) << ROW_INDEX_SHIFT
    feature_groups = (
        _spline_features(_text_statistics(texts, words, hashes, row_prefixes)),
        _metadata_features(metadata),
        _word_frequencies(row_prefixes | hashes >> (64 - word_bits), words.per_text),
    )
    rows, features, values = (
        np.concatenate(column) for column in zip(*feature_groups, strict=True)
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        features[order].astype(np.int32),
        values[order].astype(np.float32),
        lengths_to_offsets(np.bincount(rows)),
    )


def _word_frequencies(
    packed_keys: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    unique_keys, counts = np.unique(packed_keys.view(np.int64), return_counts=True)
    rows = unique_keys >> ROW_INDEX_SHIFT
    return (
        rows,
        FIRST_WORD + (unique_keys & (2**ROW_INDEX_SHIFT - 1)),
        np.sqrt(counts / n_words[rows]),
    )


def _metadata_features(metadata: pa.ListArray) -> tuple[np.ndarray, ...]:
    rows = np.repeat(np.arange(len(metadata)), metadata.value_lengths().to_numpy())
    return (
        rows,
        FIRST_METADATA + metadata.flatten().to_numpy() % N_METADATA_BUCKETS,
        np.full(len(rows), FIELD_VALUE),
    )


def _spline_features(statistics: np.ndarray) -> tuple[np.ndarray, ...]:
    scaled = statistics.clip(0, 1) * (N_KNOTS - 1)
    lower_knot = np.minimum(scaled.astype(np.int64), N_KNOTS - 2)
    features = lower_knot + N_KNOTS * np.arange(N_STATISTICS)
    values = FIELD_VALUE * np.hstack([lower_knot + 1 - scaled, scaled - lower_knot])
    rows = np.repeat(np.arange(len(statistics)), 2 * N_STATISTICS)
    return rows, np.hstack([features, features + 1]).ravel(), values.ravel()


def _text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray, row_prefixes: np.ndarray
) -> np.ndarray:
    """Compute byte class ratios, word count, word length statistics and repetition rates for each text."""
    data, offsets = flatten_bytes(texts)
    flat_indices = np.repeat(np.arange(len(texts)) * N_CLASSES, np.diff(offsets))
    flat_indices += np.frombuffer(data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    class_counts = np.bincount(flat_indices, minlength=len(texts) * N_CLASSES).reshape(
        -1, N_CLASSES
    )
    n_words = np.maximum(words.per_text, 1)

    def rate_per_word(packed_keys: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                (packed_keys >> ROW_INDEX_SHIFT).view(np.int64), minlength=len(texts)
            )
            / n_words
        )

    def duplicate_rate(packed_keys: np.ndarray) -> np.ndarray:
        return rate_per_word(packed_keys) - rate_per_word(sorted_distinct(packed_keys))

    lengths = np.diff(words.bounds)
    hash_shift = 64 - ROW_INDEX_SHIFT
    unigrams = row_prefixes | hashes >> hash_shift
    trigrams = (
        row_prefixes[2:]
        | ((hashes[:-2] * GOLDEN_GAMMA + hashes[1:-1]) * GOLDEN_GAMMA + hashes[2:])
        >> hash_shift
    )
    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            np.log2(1 + words.per_text) / 16,
            np.diff(words.bounds[words.firsts]) / n_words / 16,
            rate_per_word(row_prefixes[lengths <= 2]),
            rate_per_word(row_prefixes[lengths >= 16]),
            rate_per_word(unigrams[1:][unigrams[1:] == unigrams[:-1]]),
            duplicate_rate(unigrams),
            duplicate_rate(trigrams[row_prefixes[2:] == row_prefixes[:-2]]),
        ]
    )
