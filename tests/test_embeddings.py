"""Tests for product embedding training."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from basketwise.functions.matrices import normalize_rows
from basketwise.jobs import embeddings as jobs
from basketwise.operators.similarity import neighbours
from basketwise.plans import clusters, products
from basketwise.plans.common_sql import DATED_LINES, PRODUCT_NAMES
from basketwise.sources.saved_models import load_report, load_vectors
from basketwise.sources.tables import load, table_path
from tests.comparing import query, collect_sorted_rows
from tests.samples import (
    to_ids_and_matrix,
    generate_clustered_baskets,
    build_sales_rows,
    write_tables,
)
from tests.test_clustering import assert_valid_kmeans_clusters

ADJACENT_PRODUCTS_SQL = f"""
SELECT product_id, lead(product_id) OVER (PARTITION BY sale_day, shop_id, contact_id ORDER BY line_id) AS next
FROM {DATED_LINES} QUALIFY next <> product_id
"""
VOCABULARY_SQL = (
    f"SELECT product_id FROM {DATED_LINES} GROUP BY 1 HAVING count(*) >= 5 ORDER BY 1"
)


def compute_cosine_similarity_gain(data_dir, ids, vectors):
    """Return the mean cosine similarity of products adjacent in a basket minus the mean over all distinct pairs."""
    similarities = normalize_rows(vectors) @ normalize_rows(vectors).T
    pairs = np.array(query(data_dir, ADJACENT_PRODUCTS_SQL))
    left, right = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    return (
        similarities[left, right].mean()
        - similarities[~np.eye(len(ids), dtype=bool)].mean()
    )


def test_training_excludes_validation_customers(spark, small_dir, tmp_path):
    model_path = str(tmp_path / "model")
    baskets_path = str(tmp_path / "baskets")
    embeddings_df = jobs.train_embeddings(
        spark,
        sales=table_path(small_dir, "receipt_lines"),
        model=model_path,
        validation_baskets=baskets_path,
    )
    validation_customers = {
        row.contact_id for row in spark.read.parquet(baskets_path).collect()
    }
    lines = query(small_dir, f"SELECT contact_id, product_id FROM {DATED_LINES}")
    counts = Counter(
        product for customer, product in lines if customer not in validation_customers
    )
    assert validation_customers and dict(
        collect_sorted_rows(embeddings_df.drop("vector"))
    ) == {product: n for product, n in counts.items() if n >= 5}
    assert {entry["side"] for entry in load_report(spark, model_path)} == {
        "train",
        "validation",
    }
    assert (
        compute_cosine_similarity_gain(small_dir, *to_ids_and_matrix(embeddings_df))
        > 0.05
    )


def test_similar_products_are_nearest_neighbours_and_often_adjacent_in_baskets(
    spark, small_dir, monkeypatch
):
    saved_paths = []
    original_save_vectors = jobs.save_vectors
    monkeypatch.setattr(
        jobs,
        "save_vectors",
        lambda *args: saved_paths.append(args[1]) or original_save_vectors(*args),
    )
    rows = products.baskets_to_similar_products(spark, small_dir).collect()
    ids, vectors = to_ids_and_matrix(load_vectors(spark, saved_paths[0]))
    similarities = normalize_rows(vectors) @ normalize_rows(vectors).T - 3 * np.eye(
        len(ids)
    )
    nearest_indices = np.argsort(-similarities.round(6), kind="stable")[:, :3]
    assert [row.neighbour_id for row in sorted(rows)] == ids[
        nearest_indices
    ].ravel().tolist()
    expected = np.take_along_axis(similarities, nearest_indices, 1).ravel()
    assert [row.similarity for row in sorted(rows)] == pytest.approx(expected, abs=6e-7)
    vocabulary = [product for (product,) in query(small_dir, VOCABULARY_SQL)]
    names = dict(query(small_dir, f"FROM {PRODUCT_NAMES}"))
    assert sorted(row[:2] for row in rows) == [
        (product, rank) for product in vocabulary for rank in (1, 2, 3)
    ]
    assert all(row.neighbour_name == names.get(row.neighbour_id) for row in rows)
    adjacent_pairs = set(map(frozenset, query(small_dir, ADJACENT_PRODUCTS_SQL)))
    baseline_rate = np.mean(
        [
            {left, right} in adjacent_pairs
            for left in vocabulary
            for right in vocabulary
            if left < right
        ]
    )
    assert (
        np.mean([{row.product_id, row.neighbour_id} in adjacent_pairs for row in rows])
        > 1.5 * baseline_rate
    )


def test_named_clusters_have_catalog_names_informative_embeddings_and_converged_labels(
    spark, small_dir
):
    rows = sorted(clusters.baskets_to_named_clusters(spark, small_dir).collect())
    ids, _, vectors, labels = map(np.array, zip(*rows, strict=True))
    names = dict(query(small_dir, f"FROM {PRODUCT_NAMES}"))
    assert [row.name for row in rows] == [names.get(row.product_id) for row in rows]
    assert compute_cosine_similarity_gain(small_dir, ids, vectors) > 0.05
    assert_valid_kmeans_clusters(vectors, labels, at_least=18)


def test_embeddings_are_independent_of_spark_parallelism(
    spark, medium_dir, setting, monkeypatch
):
    expected = to_ids_and_matrix(products.train_product_embeddings(spark, medium_dir))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 64)
    setting("spark.sql.shuffle.partitions", "7")
    actual = to_ids_and_matrix(products.train_product_embeddings(spark, medium_dir))
    assert (expected[0] == actual[0]).all() and compute_cosine_similarity_gain(
        medium_dir, *expected
    ) > 0.3
    np.testing.assert_allclose(expected[1], actual[1], rtol=1e-6)


def test_neighbour_hit_rate_for_validation_customers_matches_expected_probability(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, {"receipt_lines": build_sales_rows(generate_clustered_baskets())}
    )
    metrics_by_split = {
        row.side: row
        for row in products.backtest_product_embeddings(spark, data_dir).collect()
    }
    assert metrics_by_split["train"].n_trials + metrics_by_split[
        "validation"
    ].n_trials == 4 * len(generate_clustered_baskets())
    # Of the nine other products in a cluster, three are in the basket and three are nearest neighbours.
    assert metrics_by_split["validation"].hit_rate == pytest.approx(
        1 - comb(6, 3) / comb(9, 3), abs=0.06
    )
