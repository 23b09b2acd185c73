"""Vectorised word tokenisation and hashing for batches of UTF-8 texts, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketwise.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
)

SPACE = ord(" ")
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values, avoiding the slower hash-based implementation of ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenised into words, with A-Z lowercased.

    ``letters`` holds the concatenated word bytes without separators, ``bounds`` each word's byte offset, and
    ``firsts`` the index of each text's first word. The two offset arrays end with the total byte and word counts.
    """

    letters: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE
    ) -> "Words":
        data, offsets = flatten_bytes(texts)
        normalised = data.tobytes().translate(translation_table)
        in_word = np.frombuffer(normalised, np.uint8) != SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:])
        word_bytes = np.frombuffer(normalised.translate(None, b" "), np.uint8)
        return cls(
            word_bytes,
            lengths_to_offsets(ends - starts + 1),
            np.searchsorted(starts, offsets),
        )

    @property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.per_text)

    def as_lists(self) -> pa.ListArray:
        """Return each text's words as a list of binary values."""
        return pa.ListArray.from_arrays(
            self.firsts, to_binary_array(self.letters, self.bounds)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of every word, processing it in 8-byte chunks."""
        lengths = np.diff(self.bounds)
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = positions_within_runs(n_chunks) << 3
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.letters) + 1, "<u8", padded, strides=(1,))
        remaining = (np.repeat(lengths, n_chunks) - chunk_offsets).view(np.uint64)
        chunks = uint64_windows[np.repeat(self.bounds[:-1], n_chunks) + chunk_offsets]
        chunks <<= (8 - np.minimum(remaining, 8)) << 3
        return np.add.reduceat(
            mix64(mix64(chunks) + remaining), lengths_to_offsets(n_chunks)[:-1]
        )
