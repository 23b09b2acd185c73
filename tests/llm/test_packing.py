import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketwise.llm import queries
from basketwise.llm.packing import (
    PackingSettings,
    as_pieces,
    pack_documents,
    plan_steps,
    plan_windows,
)
from basketwise.llm.tables import load
from tests.comparing import collect_sorted_rows
from tests.llm.samples import create_documents_df, generate_text

SMALL_SETTINGS = PackingSettings(
    tiers=(4, 8, 16), max_padding=1, step_tokens=64, ranks=2
)


def test_each_token_is_packed_exactly_once_without_gaps(spark, corpus_dir, corpus_rows):
    vocabulary = queries.packing_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = Counter()
    for doc_id, text in corpus_rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )

    pieces_df = as_pieces(
        pack_documents(load(spark, corpus_dir, "documents"), vocabulary)
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.length, piece.ids_crc32) == (len(ids), zlib.crc32(piece.ids))
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, position, token)
            for position, token in enumerate(ids, piece.start)
        )
    assert actual == expected
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert (
        sum(2048 - n for n in sequence_lengths.values() if n.bit_count() > 1)
        <= 2048 + 0.005 * expected.total()
    )
    assert collect_sorted_rows(
        queries.packed_pieces(spark, corpus_dir)
    ) == collect_sorted_rows(pieces_df.drop("ids"))


def test_multi_pool_packing_is_independent_of_partitioning(spark, small_dir):
    docs_df = load(spark, small_dir, "documents")
    vocabulary = queries.packing_vocabulary()
    original_rows, repartitioned_rows = (
        collect_sorted_rows(
            pack_documents(input_df, vocabulary, PackingSettings(pool_bytes=100_000))
        )
        for input_df in (docs_df, docs_df.repartition(3, "n_chars"))
    )
    assert original_rows == repartitioned_rows
    assert (
        len({row[0] for row in original_rows}) == len(original_rows)
        and len({row[0] >> 32 for row in original_rows}) > 3
    )


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i, 5)) for i in range(2000)] + [(None, None)] * 1000
    )
    settings = PackingSettings(pool_bytes=100_000)
    original_pieces, repartitioned_pieces = (
        as_pieces(pack_documents(input_df, queries.packing_vocabulary(), settings))
        .filter("doc_id IS NULL")
        .collect()
        for input_df in (docs_df, docs_df.repartition(3))
    )
    pieces_per_pool = Counter(piece.sequence_id >> 32 for piece in original_pieces)
    assert pieces_per_pool.total() == 1000 and max(pieces_per_pool.values()) < 200
    assert Counter(original_pieces) == Counter(repartitioned_pieces)


@given(st.lists(st.integers(1, 70)))
def test_windows_cover_all_documents_and_only_last_may_exceed_max_padding(doc_lengths):
    windows = plan_windows(doc_lengths, SMALL_SETTINGS)
    positions = [
        (doc, start + i)
        for window in windows
        for length, doc, start in window.pieces
        for i in range(length)
    ]
    assert sorted(positions) == [
        (doc, position)
        for doc, length in enumerate(doc_lengths)
        for position in range(length)
    ]
    for window in windows[:-1]:
        assert (
            0
            <= window.tier - sum(piece.length for piece in window.pieces)
            <= (window.tier == 16)
        )


def test_short_documents_fill_long_windows_before_using_smaller_tiers():
    windows = plan_windows([13, 3, 6, 2, 2, 2], SMALL_SETTINGS)
    assert [window.tier for window in windows] == [16, 8, 4]
    assert [[piece.length for piece in window.pieces] for window in windows] == [
        [13, 3],
        [6, 2],
        [2, 2],
    ]


def test_steps_use_single_tier_and_balance_load_across_ranks():
    settings = PackingSettings()
    windows = plan_windows(
        (1 + np.random.default_rng(0).lognormal(6, 1, 5000)).astype(int).tolist(),
        settings,
    )
    steps = list(plan_steps(windows, settings))
    critical_path_cost = 0
    for step in steps:
        assert len({window.tier for _, window in step}) == 1
        assert sum(window.tier for _, window in step) <= settings.step_tokens
        critical_path_cost += np.bincount(
            [rank for rank, _ in step], [window.attention_cost for _, window in step]
        ).max()
    assert sum(map(len, steps)) == len(windows)
    assert critical_path_cost * settings.ranks < 1.02 * sum(
        window.attention_cost for window in windows
    )
