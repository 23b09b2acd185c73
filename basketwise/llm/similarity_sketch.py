"""Compute shingle sets and their fast similarity sketches for a batch of texts.

Based on Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). A sketch has t bins. In each of the first t
rounds, every shingle is hashed to one bin; in round t + j, all shingles go to bin j, so every bin is eventually filled.
A bin keeps the minimum hash from the earliest round that reached it, so a set is done once all its bins are filled.
This takes about t log t hashes plus one per shingle, versus t per shingle for classic MinHash. Two sketches match in a
bin with probability equal to their sets' Jaccard similarity, and the number of matches satisfies Chernoff bounds.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketwise.llm.batches import lengths_to_offsets, positions_within_runs
from basketwise.llm.words import GOLDEN_GAMMA, Words, mix64, sorted_distinct

EMPTY = np.uint64(2**64 - 1)
# A bin value packs the round number above this many low bits of the hash.
ROUND_SHIFT = 40


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` words. A shorter text yields one shingle, and a text with no words yields none."""
        words = Words.split(texts)
        # Zero-pad each text so that a short text's only shingle doesn't extend into the next text.
        starts = words.firsts[:-1] + width * np.arange(len(texts))
        padded_hashes = np.zeros(words.firsts[-1] + width * (len(texts) + 1), np.uint64)
        padded_hashes[np.arange(words.firsts[-1]) + width * words.owners] = (
            words.hashes()
        )
        window_hashes = padded_hashes[:-width].copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded_hashes[offset : offset - width]
        counts = np.where(
            words.per_text > 0, np.maximum(words.per_text - width + 1, 1), 0
        )
        sets = [
            sorted_distinct(window_hashes[start : start + n])
            for start, n in zip(starts, counts, strict=True)
        ]
        return cls(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> list[np.ndarray]:
        return [self.hashes[start:stop] for start, stop in pairwise(self.offsets)]


def compute_sketches(sets: ShingleSets, n_bins: int, seed: int) -> np.ndarray:
    """Return one sketch row of ``n_bins`` values per set. All bins of an empty set are ``EMPTY``."""
    sizes = sets.sizes
    bins = np.full((len(sizes), n_bins), EMPTY)
    salts = mix64(
        np.arange(2 * n_bins, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    )
    pending, next_round = np.flatnonzero(sizes), 0
    while len(pending):
        # Process rounds in growing batches. Extra rounds are harmless, as they can't overwrite an earlier round's value.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * n_bins),
            dtype=np.uint64,
        )[:, None]
        shingles = sets.hashes[
            np.repeat(sets.offsets[pending], sizes[pending])
            + positions_within_runs(sizes[pending])
        ]
        hashes = mix64(shingles ^ salts[rounds])
        bin_indices = np.where(
            rounds < n_bins,
            (hashes >> ROUND_SHIFT) * n_bins >> (64 - ROUND_SHIFT),
            rounds % n_bins,
        )
        flat_indices = bin_indices.view(np.int64) + np.repeat(
            pending * n_bins, sizes[pending]
        )
        values = rounds << ROUND_SHIFT | hashes & (2**ROUND_SHIFT - 1)
        np.minimum.at(bins.ravel(), flat_indices.ravel(), values.ravel())
        pending = pending[(bins[pending] == EMPTY).any(axis=1)]
        next_round = next_round + len(rounds)
    return bins
