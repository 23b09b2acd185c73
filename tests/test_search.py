"""Tests for vector search against brute-force pairwise scoring."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketwise.functions.matrices import normalize_rows
from basketwise.functions.top_matches import find_top_matches, prepare_block
from basketwise.operators import excluding, search
from basketwise.operators.search import VectorSearch
from basketwise.operators.similarity import neighbours
from basketwise.plans import products
from basketwise.sources.local import create_small_dataframe
from tests.comparing import collect_sorted_rows


def create_vectors_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "id bigint, vector array<double>"
    )


def check_and_compute_recall(
    matches_df, query_ids, candidate_ids, expected_scores, k, tolerance
):
    """Validate the top-k structure and scores, and return the fraction of matches that reach the exact k-th score."""
    table = matches_df.toArrow().sort_by(
        [(matches_df.columns[0], "ascending"), ("rank", "ascending")]
    )
    actual_query_ids, ranks, match_ids, actual_scores = (
        column.to_numpy().reshape(-1, k) for column in table.columns
    )
    assert (actual_query_ids == query_ids[:, None]).all() and (
        ranks == np.arange(1, k + 1)
    ).all()
    np.testing.assert_allclose(
        actual_scores,
        np.take_along_axis(
            expected_scores, np.searchsorted(candidate_ids, match_ids), 1
        ),
        atol=6e-7,
    )
    assert (
        (np.diff(actual_scores) < 0)
        | ((np.diff(actual_scores) == 0) & (np.diff(match_ids) > 0))
    ).all()
    return (actual_scores >= np.sort(expected_scores)[:, [-k]] - tolerance).mean()


def compute_neighbour_recall(matches_df, ids, vectors):
    ids = ids[vectors.any(axis=1)]
    vectors = normalize_rows(vectors[vectors.any(axis=1)])
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    return check_and_compute_recall(
        matches_df, ids, ids, similarities, 5, tolerance=6e-7
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 7, 300, 5000]),
    st.integers(1, 6),
    st.booleans(),
    st.booleans(),
)
def test_block_top_k_matches_full_sort(seed, n_candidates, n_dims, cosine, many_ties):
    rng = np.random.default_rng(seed)

    def generate_vectors(n):
        vectors = rng.normal(size=(n, n_dims)) * rng.lognormal(size=(n, 1))
        vectors = vectors.round() if many_ties else vectors
        return vectors[vectors.any(axis=1)] if cosine else vectors

    queries = generate_vectors(40)
    candidates = generate_vectors(n_candidates)
    ids = rng.permutation(len(candidates)) - 3
    k_values = rng.choice([1, 3, 5, 90], len(queries))
    matches = find_top_matches(
        queries,
        k_values,
        np.full(len(queries), -np.inf),
        prepare_block(ids, candidates, cosine),
        cosine,
    )

    scores = (
        (normalize_rows(queries) @ normalize_rows(candidates).T).round(6)
        if cosine
        else queries @ candidates.T
    )
    for row, k in enumerate(k_values):
        top_indices = np.lexsort((ids, -scores[row]))[:k]
        assert matches.ids[matches.rows == row].tolist() == ids[top_indices].tolist()
        np.testing.assert_allclose(
            matches.scores[matches.rows == row], scores[row, top_indices], atol=1e-9
        )


@pytest.mark.parametrize("cosine", [False, True], ids=["dot", "cosine"])
def test_cell_pruning_preserves_matches_for_mixed_norms_and_signs(
    spark, request, cosine
):
    rng = np.random.default_rng(6)
    queries, candidates = rng.normal(size=(2, 1500, 4)) * rng.lognormal(
        0, 3, size=(2, 1500, 1)
    )
    queries[::50], candidates[::70] = 0, 0
    # Make the candidates non-negative so that some queries have no positive scores.
    queries = create_vectors_df(spark, queries)
    candidates = create_vectors_df(spark, np.abs(candidates))

    expected = collect_sorted_rows(
        VectorSearch(candidates, cosine=cosine).top_k(queries, "vector", 30)
    )
    request.getfixturevalue("no_broadcast")
    assert (
        collect_sorted_rows(
            VectorSearch(candidates, cosine=cosine).top_k(queries, "vector", 30)
        )
        == expected
    )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark, either_way):
    vectors = np.random.default_rng(1).normal(size=(900, 7))
    vectors[::3] = vectors[0]
    matches_df = (
        neighbours(create_vectors_df(spark, vectors), 3)
        .filter("id in (3, 897)")
        .drop("rank")
    )
    assert collect_sorted_rows(matches_df) == [
        (3, 0, 1.0),
        (3, 6, 1.0),
        (3, 9, 1.0),
        (897, 0, 1.0),
        (897, 3, 1.0),
        (897, 6, 1.0),
    ]


def test_returns_fewer_than_k_matches_with_too_few_candidates(spark, either_way):
    vectors_df = create_vectors_df(spark, [[1.0, 0.0], [0.0, 0.0], [-3.0, 4.0]])
    for approximate in (False, True):
        assert collect_sorted_rows(
            neighbours(vectors_df, 5, approximate=approximate)
        ) == [(0, 1, 2, -0.6), (2, 1, 0, -0.6)]
    assert (
        VectorSearch(vectors_df.filter("id = 1"), cosine=True)
        .top_k(vectors_df, "vector", 5)
        .count()
        == 0
    )


def test_approximate_neighbours_have_high_recall_on_unclustered_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 50))
    assert (
        compute_neighbour_recall(
            neighbours(create_vectors_df(spark, vectors), 5, approximate=True),
            np.arange(3000),
            vectors,
        )
        >= 0.95
    )


def test_query_with_most_candidates_excluded_emits_k_matches_per_shard(
    spark, either_way, monkeypatch
):
    monkeypatch.setattr(excluding, "SHARD_ROWS", 250)
    shard_results = []

    def spy_match_in_shards(*args):
        shard_results.append(excluding.match_in_shards(*args))
        return shard_results[-1]

    monkeypatch.setattr(search, "match_in_shards", spy_match_in_shards)
    candidates, queries = np.split(np.random.default_rng(2).random((1004, 3)), [1000])
    ranking = np.argsort(-queries @ candidates.T).tolist()
    excluded_ids = [ranking[0][:900], ranking[1][1:900:2], ranking[2], ranking[3][:2]]
    exclusions_df = create_small_dataframe(
        spark,
        [(i, match_id) for i in range(4) for match_id in excluded_ids[i]],
        "id bigint, match_id bigint",
    )
    matches_df = VectorSearch(create_vectors_df(spark, candidates), cosine=False).top_k(
        create_vectors_df(spark, queries), "vector", 3, exclude=exclusions_df
    )
    expected_ids = [
        [match_id for match_id in ranking[i] if match_id not in excluded_ids[i]][:3]
        for i in range(4)
    ]
    assert collect_sorted_rows(matches_df.drop("score")) == [
        (i, *entry) for i in range(4) for entry in enumerate(expected_ids[i], 1)
    ]
    assert collect_sorted_rows(shard_results[0].groupBy("id").count()) == [(0, 3 * 4)]
