"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from basketwise.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_text_blocks,
)
from basketwise.llm.rows import text_or_empty

BLOCK_BYTES = 3 * 2**20
MAX_REMEMBERED_BYTES = 48 * 2**20
FRAGMENTS_PER_CALL = 512

BatchFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Pre-tokenizer split patterns whose tokens never cross a boundary from ``_fragment_starts``.
WORDWISE_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is sent to executors, plus the end-of-document token id."""

    definition: str
    end_id: int
    id_bytes: int
    wordwise: bool
    specials_as_text: bool

    @classmethod
    def from_file(
        cls,
        name: str,
        *,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> Self:
        """Read a ``tokenizer.json`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        A special token that appears literally in a text is encoded as its id, unless ``specials_as_text`` is set.
        """
        tokenizer = Tokenizer.from_file(
            str(Path(folder or os.environ["TOKENIZER_DIR"], name))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
        definition = tokenizer.to_str()
        return cls(
            definition,
            end_id,
            id_bytes,
            _is_wordwise(json.loads(definition)),
            specials_as_text,
        )

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every token id."""
        return np.dtype(f"<u{self.id_bytes}")


def encodable_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty()).alias("text")


def batch_encoder(spark: SparkSession, vocabulary: Vocabulary) -> BatchFunction:
    """Return a batch function that replaces ``text`` with ``ids``: token ids plus ``end_id``, as ``vocabulary.dtype``."""
    # Python workers retain broadcast values between tasks, so this list acts as a per-worker encoder cache.
    encoder_cache = spark.sparkContext.broadcast([])

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            if not encoder_cache.value:
                encoder_cache.value.append(Encoder(vocabulary))
            yield block.drop_columns("text").append_column(
                "ids", encoder_cache.value[0].encode(block["text"])
            )

    return encode_batches


class Encoder:
    """Caching tokenizer wrapper that produces the same ids without re-tokenizing repeated words.

    Texts are split only at boundaries the tokenizer would also use. For unrecognized tokenizers, they are not split.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(vocabulary.dtype)))

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_start = (
            _fragment_starts(data)
            if self.vocabulary.wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_start[offsets] = True
        fragment_offsets = np.flatnonzero(is_start)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        encoded = self._look_up(fragments.dictionary).take(fragments.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, offsets)
        ]
        ids = np.insert(
            encoded.values.to_numpy(), token_offsets[1:], self.vocabulary.end_id
        )
        return to_binary_array(ids, token_offsets + np.arange(len(token_offsets)))

    def _look_up(self, fragments: pa.Array) -> pa.ListArray:
        if self.known.nbytes + self.known_ids.nbytes > MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent fragments tend to be seen first.
            self.known, self.known_ids = (
                self.known[: len(self.known) // 2],
                self.known_ids[: len(self.known) // 2],
            )
        fragment_indices = pc.index_in(self.known, fragments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )
        uncached = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(uncached))
        chunks = (
            uncached.slice(start, FRAGMENTS_PER_CALL)
            for start in range(0, len(uncached), FRAGMENTS_PER_CALL)
        )
        self.known = pa.concat_arrays([self.known, uncached])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, *map(self._tokenize, chunks)]
        )
        return self.known_ids.take(cache_indices)

    def _tokenize(self, fragments: pa.Array) -> pa.ListArray:
        words = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, self.vocabulary.dtype)
        )


def _fragment_starts(data: np.ndarray) -> np.ndarray:
    """Mark fragment starts: a space or newline right after a word, or a period or comma right after an ASCII letter.

    A whitespace run is never split: its tokens depend on whether a word, a special token or the end of text follows.
    """
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    is_non_whitespace = data > ord(" ")
    is_non_whitespace[1:] &= data[:-1] != 0xC2
    is_non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        is_non_whitespace[:-1] & ((data == ord(" ")) | (data == ord("\n")))[1:]
    )
    is_start[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    return is_start


def _is_wordwise(definition: dict) -> bool:
    """Return whether tokenizing fragments separately is known to yield the same ids as tokenizing the full text."""
    normalizers = _pipeline_steps(definition["normalizer"], "normalizers")
    added_tokens = definition["added_tokens"]
    if any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in added_tokens
    ):
        return False
    match _pipeline_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}]:
            return not normalizers
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel"},
        ]:
            return pattern in WORDWISE_PATTERNS and all(
                step in WORDWISE_NORMALIZERS for step in normalizers
            )
    return False


def _pipeline_steps(part: dict | None, sequence_field: str) -> list[dict]:
    return part.get(sequence_field, [part]) if part else []
