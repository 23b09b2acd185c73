import random
import zlib
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from basketwise.llm import context_mixing, queries
from basketwise.llm.bit_predictor import (
    MixingSettings,
    extract_events,
    predict_bits,
    initial_parameters,
)
from basketwise.llm.context_mixing import (
    MAX_ADAPTATION_STEP,
    CodeLengthEstimator,
    MixingModel,
    fit_mixing,
)
from basketwise.llm.lm_scoring import count_unigrams, score_documents
from basketwise.llm.saved_models import load_model, save_model
from basketwise.llm.words import Words
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    spaced_words,
)

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
TRAINING_ROWS = [(seed, generate_text(seed, 300)) for seed in range(100)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixing(
        create_documents_df(spark, TRAINING_ROWS), MixingSettings(table_bits=18)
    )


def compute_unigram_scores(rows, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in [*spaced_words(text), None]
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*spaced_words(text), None]]
        score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def compute_bits_per_byte(model, *texts):
    bits, n_bytes = CodeLengthEstimator(model).measure(
        Words.split(pa.array(texts)).as_lists()
    )
    return bits / n_bytes


def test_baseline_matches_brute_force(spark, corpus_dir, corpus_rows):
    training_rows = [
        row
        for row in corpus_rows
        if row[0] is None or zlib.crc32(str(row[0]).encode()) % 7 != 2
    ]
    scores = queries.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_rows(
        scores.select(BASE_COLUMNS),
        list(compute_unigram_scores(corpus_rows, training_rows)),
    )
    assert scores["held_out"].to_pylist().count(False) == len(training_rows)
    assert all(-np.inf < score < 0 for score in scores["score"].to_pylist())


def test_counts_are_exact_for_words_outside_broadcast_vocabulary(
    odd_docs, model, no_broadcast
):
    scores = score_documents(
        odd_docs, model, count_unigrams(odd_docs.filter("doc_id > 8")), common_words=20
    )
    training_rows = [row for row in EDGE_CASE_ROWS if (row[0] or 0) > 8]
    assert_same_rows(
        scores.select(BASE_COLUMNS),
        list(compute_unigram_scores(EDGE_CASE_ROWS, training_rows)),
    )


def test_next_byte_probabilities_sum_to_one_for_each_predictor(model):
    for context in (b"a ba", b"\xff\x00zz"):
        events = np.uint64(int.from_bytes(context) << 8) + np.arange(
            256, dtype=np.uint64
        )
        logits = predict_bits(
            events, model.counters, model.parameters, model.settings
        ).opinions.reshape(256, 8, -1)
        assert (1 / (1 + np.exp(-logits))).prod(axis=1).sum(axis=0) == pytest.approx(
            1, abs=1e-4
        )


def test_code_length_matches_sequential_reference(model):
    text = generate_text(500, 400) + " ¿und?"
    settings = model.settings
    events = extract_events(np.frombuffer(f"\n\n\n\n{text}\n".encode(), np.uint8), 4)
    weights, bits = np.full(4, 0.25), 0.0
    for start in range(0, len(events), settings.adaptation_bytes):
        chunk = events[start : start + settings.adaptation_bytes]
        logits = predict_bits(
            chunk, model.counters, model.parameters, settings
        ).opinions
        probs = 1 / (1 + np.exp(-logits @ weights))
        bits -= np.log2(probs).sum()
        weights += (settings.adaptation_rate * (1 - probs) @ logits).clip(
            -MAX_ADAPTATION_STEP, MAX_ADAPTATION_STEP
        )
    assert compute_bits_per_byte(model, generate_text(1, 900), text, "")[
        1
    ] == pytest.approx(bits / len(events), rel=1e-3)


def test_held_out_text_compresses_well_and_training_and_adaptation_reduce_loss(model):
    text = generate_text(1000, 2000)
    shuffled_text = "".join(
        random.Random(0).sample(text, len(text))
    )  # Synthetic: same characters in random order
    text_bpb, shuffled_bpb = compute_bits_per_byte(model, text, shuffled_text)
    assert (
        1.6 < text_bpb < 1.9 and shuffled_bpb > 2 * text_bpb
    )  # The generated text's entropy is 1.66 bits per byte
    assert (
        text_bpb
        < compute_bits_per_byte(
            replace(model, parameters=initial_parameters(model.settings)), text
        )[0]
    )
    assert (
        shuffled_bpb
        < compute_bits_per_byte(
            replace(model, settings=replace(model.settings, adaptation_rate=0)),
            shuffled_text,
        )[0]
    )


def test_sharded_training_counts_all_rows_and_is_independent_of_partitioning(
    spark, model, monkeypatch
):
    monkeypatch.setattr(context_mixing, "SHARD_EVENTS", 1000)
    model_a, model_b = (
        fit_mixing(
            create_documents_df(spark, TRAINING_ROWS).repartition(n), model.settings
        )
        for n in (1, 5)
    )
    assert (
        model_a.counters == model.counters
    ).all() and model_a.parameters == pytest.approx(model_b.parameters, abs=1e-6)
    assert model_a.counters.sum(dtype=np.float64) == 8 * 5 * sum(
        len(text) + 1 for _, text in TRAINING_ROWS
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    assert compute_bits_per_byte(
        fit_mixing(create_documents_df(spark, [])), "any text", ""
    ) == pytest.approx(8)


def test_counter_table_grows_with_corpus_up_to_size_limit(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert len(fit_mixing(docs).counters) > len(
        fit_mixing(docs.filter("doc_id < 5")).counters
    )
    assert fit_mixing(docs, MixingSettings(table_bits=12)).settings.table_bits == 12


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, MixingModel, str(tmp_path))
    assert loaded.settings == model.settings and compute_bits_per_byte(
        loaded, "bade fi"
    ) == compute_bits_per_byte(model, "bade fi")
