"""Tests for exact search over large query sets, which reads queries and candidates in packed batches."""

import numpy as np
import pytest

from basketwise.operators import cell_index, search
from basketwise.operators.search import VectorSearch
from basketwise.operators.similarity import neighbours
from basketwise.plans import products
from basketwise.session import BROADCAST_BYTES_SETTING
from tests.comparing import collect_sorted_rows
from tests.samples import generate_clustered_baskets, build_sales_rows, write_tables
from tests.test_search import create_vectors_df
from tests.traffic import measure_io


def test_queries_probing_all_cells_are_not_replicated_per_cell(spark, request):
    matrix = np.random.default_rng(0).normal(size=(7000, 60))
    vectors_df = create_vectors_df(spark, matrix)
    expected = collect_sorted_rows(neighbours(vectors_df, 3))
    request.getfixturevalue("no_broadcast")
    metrics = measure_io(spark, lambda: collect_sorted_rows(neighbours(vectors_df, 3)))
    assert metrics.result == expected
    assert 0 < metrics.shuffled < 8 * matrix.nbytes


@pytest.mark.parametrize("cosine", [False, True], ids=["dot", "cosine"])
def test_packed_search_matches_broadcast_search_for_mixed_norms_and_signs(
    spark, request, monkeypatch, cosine
):
    rng = np.random.default_rng(6)
    queries, candidates = rng.normal(size=(2, 1500, 4)) * rng.lognormal(
        0, 3, size=(2, 1500, 1)
    )
    queries[::50], candidates[::70], candidates[1::3] = 0, 0, candidates[1]
    queries = create_vectors_df(spark, queries)
    candidates = create_vectors_df(spark, np.abs(candidates))

    expected = collect_sorted_rows(
        VectorSearch(candidates, cosine=cosine).top_k(queries, "vector", 30)
    )
    request.getfixturevalue("no_broadcast")
    monkeypatch.setattr(search, "MOST_VISITS", 0)
    monkeypatch.setattr(cell_index, "SHARD_ROWS", 50)
    assert (
        collect_sorted_rows(
            VectorSearch(candidates, cosine=cosine).top_k(queries, "vector", 30)
        )
        == expected
    )


def test_backtest_runs_one_search_for_both_splits(spark, tmp_path, monkeypatch):
    search_calls = []
    original_top_k = VectorSearch.top_k
    monkeypatch.setattr(
        VectorSearch,
        "top_k",
        lambda *args, **kwargs: search_calls.append(1)
        or original_top_k(*args, **kwargs),
    )
    data_dir = write_tables(
        tmp_path, {"receipt_lines": build_sales_rows(generate_clustered_baskets())}
    )
    assert products.backtest_product_embeddings(spark, data_dir).count() == 2
    assert len(search_calls) == 1


def test_dropping_excess_duplicates_does_not_rewrite_other_vectors(spark, setting):
    matrix = np.random.default_rng(2).normal(size=(2000, 60))
    matrix[::100] = matrix[0]
    vectors_df = create_vectors_df(spark, matrix)
    expected = collect_sorted_rows(neighbours(vectors_df, 3))
    setting(BROADCAST_BYTES_SETTING, "0")
    vector_search = VectorSearch(vectors_df, cosine=True)
    metrics = measure_io(spark, lambda: vector_search.prepare(3))
    assert sum(vector_search._index(3).sizes.values()) == 2000 - 20 + 4
    assert (
        collect_sorted_rows(
            vector_search.top_k(vectors_df, "vector", 3, own_id=vectors_df.columns[0])
        )
        == expected
    )
    assert (
        0
        < metrics.written
        < 1.2
        * measure_io(
            spark, lambda: cell_index.CellIndex(vector_search.candidates, True)
        ).written
    )


def test_building_cell_index_does_not_shuffle_vectors(spark):
    matrix = np.random.default_rng(3).normal(size=(4000, 60))
    candidates_df = (
        create_vectors_df(spark, matrix).toDF("match_id", "vector").localCheckpoint()
    )
    metrics = measure_io(spark, lambda: cell_index.CellIndex(candidates_df, True))
    assert (
        sum(metrics.result.sizes.values()) == len(matrix)
        and len(metrics.result.sizes) == 32
    )
    assert 0 < metrics.shuffled < matrix.nbytes / 10
