"""Score documents with a language model and, for comparison, an add-one smoothed unigram baseline.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. The baseline uses exact counts
of all training tokens. The most frequent words, up to a fixed limit, are broadcast; the remaining rare words are
looked up with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from basketwise.llm.batches import iter_text_blocks
from basketwise.llm.bit_predictor import MixingSettings
from basketwise.llm.context_mixing import CodeLengthEstimator, MixingModel
from basketwise.llm.rows import limit_arrow_batch_size, long_id, text_bytes
from basketwise.llm.tallies import merge_partial_counts
from basketwise.llm.words import Words
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize

BLOCK_BYTES = 2 * 2**20
COMMON_WORDS = 500_000
MAX_COMMON_WORD_LENGTH = 32
# Words are never empty, so the empty string is a safe sentinel for the end token.
END_TOKEN = b""


@dataclass(frozen=True)
class UnigramCounts:
    """A materialized table of training tokens (``word``) and their counts (``n``), with corpus totals."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_ends: int


def count_unigrams(docs: DataFrame) -> UnigramCounts:
    """Count tokens across all documents. An empty or null text contributes only the end token."""
    partial_counts = (
        limit_arrow_batch_size(docs)
        .select(text_bytes())
        .mapInArrow(_count_words, "word binary, n bigint")
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    totals = counts.agg(
        F.sum("n"), count("*"), F.sum(when(col("word") == END_TOKEN, col("n")))
    ).first()
    return UnigramCounts(counts, *(total or 0 for total in totals))


def score_documents(
    docs: DataFrame,
    model: MixingModel,
    unigrams: UnigramCounts,
    *,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, both scores and ``bits_per_byte`` per row.

    ``base_score`` and ``score`` are log10 probabilities of the whole text, including the end token. An empty or null
    text has only the end token. The baseline probability of a token seen c times in training is (c + 1) / (N + V + 1),
    where N is the total token count and V the vocabulary size; a token is known if c > 0. ``common_words`` limits the
    size of the broadcast vocabulary and does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    score = partial(
        _score_batches,
        learned=sc.broadcast((model.counters, model.parameters)),
        settings=model.settings,
        common=sc.broadcast(_most_frequent_words(unigrams.counts, common_words)),
    )
    schema = "doc_id bigint, n_words bigint, log_counts double, rare array<binary>, bits double, n_bytes bigint"
    scored = (
        limit_arrow_batch_size(docs)
        .select(long_id(), text_bytes())
        .mapInArrow(score, schema)
    )
    scored = materialize(
        scored.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )

    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_counts = join_lookup(rare_words, unigrams.counts, "word", spread_by=["row"])
    rare_stats = rare_counts.groupBy("row").agg(
        count("*").alias("n_found"), F.sum(F.log10(col("n") + 1)).alias("rare_logs")
    )
    n_tokens = col("n_words") + 1
    n_known = (
        col("n_words")
        - col("n_rare")
        + zeroifnull("n_found")
        + int(unigrams.n_ends > 0)
    )
    log_counts = (
        col("log_counts") + zeroifnull("rare_logs") + log10(unigrams.n_ends + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        lit(unigrams.n_tokens).cast("bigint").alias("train_tokens"),
        (
            log_counts - n_tokens * log10(unigrams.n_tokens + unigrams.n_distinct + 1)
        ).alias("base_score"),
        (col("bits") * -log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_block_counts() -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            yield pa.record_batch(
                Words.split(block["text"]).as_lists().values.value_counts().flatten(),
                ["word", "n"],
            )
            yield pa.record_batch({"word": [END_TOKEN], "n": [len(block)]})

    return merge_partial_counts(iter_block_counts())


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return frequent short words, using the lowest power-of-two count threshold that keeps at most ``max_words``."""
    short_words = counts.filter(length("word") <= MAX_COMMON_WORD_LENGTH).withColumn(
        "level", floor(log2("n"))
    )
    min_level, n_words = 64, 0
    for level, level_size in sorted(
        short_words.groupBy("level").count().collect(), reverse=True
    ):
        if (n_words := n_words + level_size) <= max_words:
            min_level = level
    return (
        short_words.filter(col("level") >= min_level)
        .select("word", "n")
        .toArrow()
        .combine_chunks()
    )


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    learned: Broadcast,
    settings: MixingSettings,
    common: Broadcast,
) -> Iterator[pa.RecordBatch]:
    estimator = CodeLengthEstimator(MixingModel(*learned.value, settings))
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        words = Words.split(block["text"])
        word_lists = words.as_lists()
        counts = _look_up(word_lists.values, common.value)
        rare_indices = np.flatnonzero(counts == 0)
        bits, n_bytes = estimator.measure(word_lists)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.per_text,
                "log_counts": np.bincount(
                    words.owners, np.log10(counts + 1), len(block)
                ).astype(np.float64),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indices, words.firsts),
                    word_lists.values.take(rare_indices),
                ),
                "bits": bits,
                "n_bytes": n_bytes,
            }
        )


def _look_up(words: pa.Array, common: pa.Table) -> np.ndarray:
    """Return each word's count from ``common``, or 0 if the word is missing."""
    encoded = words.dictionary_encode()
    dict_indices = (
        pc.index_in(common["word"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    counts = np.zeros(len(encoded.dictionary), np.int64)
    counts[dict_indices[dict_indices >= 0]] = common["n"].to_numpy()[dict_indices >= 0]
    return counts[encoded.indices.to_numpy()]
