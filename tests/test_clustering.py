"""Tests for k-means and silhouette scores against dense NumPy references, synthetic clusters and MLlib."""

import logging

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from basketwise.jobs.clusters import choose_clusters, list_clusters, refine_clusters
from basketwise.models import ClusterSettings
from basketwise.operators import clustering
from basketwise.plans import clusters
from basketwise.plans.common_sql import PRODUCT_NAMES
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.saved_models import (
    center_table,
    load_centers,
    load_report,
    load_settings,
    load_vectors,
)
from basketwise.sources.scratch import materialize
from basketwise.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows, query, collect_sorted_rows
from tests.samples import to_ids_and_matrix, read_vectors, write_tables


def compute_squared_distances(points, centers):
    return ((points[:, None] - centers[None]) ** 2).sum(axis=2)


def columns(df):
    return {
        name: np.array(values)
        for name, values in df.toArrow().sort_by(df.columns[0]).to_pydict().items()
    }


def assert_valid_kmeans_clusters(points, labels, at_least):
    """Assert that enough clusters are used, identical points share one, and at least 97% are nearest their own centroid."""
    cluster_ids, labels = np.unique(labels, return_inverse=True)
    assert len(cluster_ids) >= min(at_least, len(np.unique(points, axis=0)))
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    squared_distances = compute_squared_distances(
        points,
        np.array(
            [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))]
        ),
    )
    squared_errors = squared_distances[np.arange(len(points)), labels]
    assert (squared_errors <= squared_distances.min(axis=1) + 1e-12).mean() >= 0.97
    return squared_errors.sum()


def generate_nested_blobs():
    """Generate three well-separated clusters, each with two subclusters of 20 points."""
    centers = [
        (x + offset, y) for x, y in [(0, 0), (100, 0), (0, 100)] for offset in (0, 6)
    ]
    return list(
        enumerate(
            np.float32(
                np.repeat(centers, 20, axis=0)
                + np.random.default_rng(1).normal(0, 0.5, (120, 2))
            )
        )
    )


def test_cost_is_no_worse_than_mllib_and_silhouette_matches(spark, medium_dir):
    vectors_df = load_vectors(spark, medium_dir)
    centers_df = clustering.fit_centers(vectors_df, ClusterSettings())
    assigned_df = clustering.assign_clusters(
        vectors_df, centers_df, keep_vector=True
    ).withColumn("features", array_to_vector("vector"))
    assert (
        assigned_df.agg(F.sum("squared_distance")).first()[0]
        <= KMeans(k=21, seed=3).fit(assigned_df).summary.trainingCost
    )
    mllib_silhouette = ClusteringEvaluator(predictionCol="cluster_id").evaluate(
        assigned_df
    )
    assert clustering.silhouette_by_cluster(
        vectors_df, centers_df
    ).first().overall_silhouette == pytest.approx(mllib_silhouette)
    assert_same_rows(
        clustering.fit_centers(vectors_df.repartition(5), ClusterSettings()),
        collect_sorted_rows(centers_df),
    )


def test_silhouette_is_null_for_single_cluster(spark):
    vectors_df = create_small_dataframe(
        spark, generate_nested_blobs(), SCHEMAS["product_vectors"]
    )
    assert collect_sorted_rows(
        clustering.silhouette_by_cluster(
            vectors_df, center_table(spark, [[0.0, 0.0], [1e6, 0.0]])
        )
    ) == [(0, 120, None, None)]


def test_sweep_saves_model_with_true_cluster_count(spark, tmp_path):
    vectors_path = write_tables(tmp_path, {"product_vectors": generate_nested_blobs()})
    model_path = str(tmp_path / "model")
    choose_clusters(spark, vectors=vectors_path, model=model_path, fewest=2, most=8)
    assert load_settings(spark, model_path, ClusterSettings) == ClusterSettings(
        n_clusters=3
    )
    assert sorted(
        to_ids_and_matrix(load_centers(spark, model_path))[1].round().tolist()
    ) == [[3, 0], [3, 100], [103, 0]]
    assert [entry["score_rank"] for entry in load_report(spark, model_path)] == [
        1,
        2,
        3,
    ]


def test_splitting_recovers_synthetic_subclusters(spark):
    vectors_df = create_small_dataframe(
        spark, generate_nested_blobs(), SCHEMAS["product_vectors"]
    )
    centers_df = center_table(
        spark, [[0.0, 0.0], [100.0, 0.0], [0.0, 100.0], [1e6, 0.0]]
    )
    split_settings = ClusterSettings(2)
    assignments = collect_sorted_rows(
        clustering.split_all_clusters(vectors_df, centers_df, split_settings)
    )
    assert (
        len({(product // 20, *cluster_ids) for product, *cluster_ids in assignments})
        == len({tuple(cluster_ids) for _, *cluster_ids in assignments})
        == 6
    )
    assert to_ids_and_matrix(clustering.cluster_members(vectors_df, centers_df, 1))[
        0
    ].tolist() == list(range(40, 80))

    labels = columns(
        clustering.split_one_cluster(
            vectors_df, centers_df, 0, split_settings, label_all=True
        )
    )["subcluster_id"]
    assert (
        set(labels[:20]) | set(labels[20:80]) == {0, 1} and len(set(labels[20:80])) == 1
    )
    assert set(
        columns(
            clustering.split_one_cluster(vectors_df, centers_df, 3, split_settings)
        )["subcluster_id"]
    ) == {None}


def test_only_parent_cluster_is_split_and_its_subclusters_are_logged(
    spark, medium_dir, caplog
):
    with caplog.at_level(logging.INFO, "basketwise.report"):
        assignments = columns(clusters.cluster_products_two_levels(spark, medium_dir))
    points = read_vectors(medium_dir, "product_vectors")[1]
    parent_mask = assignments["cluster_id"] == 3
    assert_valid_kmeans_clusters(points, assignments["cluster_id"], at_least=20)
    assert_valid_kmeans_clusters(
        points[parent_mask],
        assignments["subcluster_id"][parent_mask].astype(int),
        at_least=6,
    )
    assert set(assignments["subcluster_id"][~parent_mask]) == {None}
    names = dict(query(medium_dir, f"FROM {PRODUCT_NAMES}"))
    assert assignments["name"].tolist() == [
        names.get(product) for product in assignments["product_id"]
    ]
    catalog_ids = set(names)
    logged_ids = {
        product
        for product in assignments["product_id"]
        if f"product_id={product}," in caplog.text
    }
    assert logged_ids and logged_ids <= catalog_ids & set(
        assignments["product_id"][parent_mask]
    )


def test_small_outlier_clusters_each_get_a_center(spark):
    rng = np.random.default_rng(0)
    outlier_centers = 60 * rng.normal(size=(10, 10))
    points = rng.normal(size=(50_100, 10)) + np.vstack(
        [np.zeros((50_000, 10)), np.repeat(outlier_centers, 10, axis=0)]
    )
    vectors_df = materialize(
        create_small_dataframe(
            spark, enumerate(points), "id bigint, vector array<double>"
        )
    )
    centers = to_ids_and_matrix(clustering.fit_centers(vectors_df, ClusterSettings()))[
        1
    ]
    assert compute_squared_distances(outlier_centers, centers).min(axis=1).max() < 5
    mllib_model = KMeans(k=21, seed=3).fit(
        vectors_df.select(array_to_vector("vector").alias("features"))
    )
    assert (
        compute_squared_distances(points, centers).min(axis=1).sum()
        < 1.05 * mllib_model.summary.trainingCost
    )


def test_refined_centers_match_twenty_lloyd_iterations(spark, small_dir):
    points, centers = (
        read_vectors(small_dir, table_name)[1].copy()
        for table_name in ("product_vectors", "cluster_centers")
    )
    for _ in range(20):
        labels = compute_squared_distances(points, centers).argmin(axis=1)
        for label in np.unique(labels):
            centers[label] = points[labels == label].mean(axis=0)
    np.testing.assert_allclose(
        columns(clusters.refine_cluster_centers(spark, small_dir))["center"],
        centers,
        atol=1e-9,
    )
