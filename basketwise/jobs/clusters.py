"""Jobs that fit, tune and list product clusters and customer segments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketwise.jobs.reporting import report
from basketwise.models import ClusterSettings
from basketwise.operators import clustering
from basketwise.operators.catalog import with_names
from basketwise.operators.cluster_reports import list_members
from basketwise.sources.catalog import read_catalog
from basketwise.sources.saved_models import (
    load_centers,
    load_factor_model,
    load_settings,
    load_vectors,
    save_centers,
)

# Service defaults: model settings, range of cluster counts to sweep, subclustering and products listed per cluster.
DEFAULT_SETTINGS = ClusterSettings()
FEWEST_CLUSTERS, MOST_CLUSTERS = 5, 199
PARENT_CLUSTER, SUBCLUSTERS = 3, 8
DEFAULT_TOP_K = 15
N_TOP_CLUSTER_COUNTS = 3


def fit_clusters(
    spark: SparkSession,
    *,
    vectors: str,
    model: str,
    settings: ClusterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save a product clustering model, then use the saved model to assign each product to a cluster.

    vectors: path to the product embeddings
    model: output path for the cluster centers and settings
    """
    return _fit_and_assign(load_vectors(spark, vectors), "vector", model, settings)


def fit_segments(
    spark: SparkSession,
    *,
    recommender: str,
    model: str,
    settings: ClusterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Segment customers by clustering their latent factors from the recommender.

    recommender: path to the customer recommender model
    model: output path for the cluster centers and settings
    """
    return _fit_and_assign(
        load_factor_model(spark, recommender).customers, "features", model, settings
    )


def choose_clusters(
    spark: SparkSession,
    *,
    vectors: str,
    model: str,
    fewest: int = FEWEST_CLUSTERS,
    most: int = MOST_CLUSTERS,
    max_iterations: int = DEFAULT_SETTINGS.max_iterations,
    seed: int = DEFAULT_SETTINGS.seed,
) -> DataFrame:
    """Fit a model for each cluster count in a range, and save the one with the best silhouette score.

    vectors: path to the product embeddings
    model: output path for the best model's cluster centers and settings
    fewest: minimum number of clusters to try
    most: maximum number of clusters to try
    max_iterations: maximum number of iterations per fit
    seed: random seed for center initialization
    """
    sweep_df = clustering.sweep_cluster_counts(
        load_vectors(spark, vectors), range(fewest, most + 1), max_iterations, seed
    )
    best_counts = report(
        "best cluster counts",
        clustering.best_cluster_counts(sweep_df, N_TOP_CLUSTER_COUNTS),
    )
    if best_counts:
        centers_df = sweep_df.filter(col("score_rank") == 1).select(
            "cluster_id", "center"
        )
        save_centers(
            centers_df,
            model,
            ClusterSettings(best_counts[0]["n_clusters"], max_iterations, seed),
            best_counts,
        )
    return sweep_df


def refine_clusters(
    spark: SparkSession,
    *,
    vectors: str,
    model: str,
    new_model: str,
    max_iterations: int = DEFAULT_SETTINGS.max_iterations,
) -> DataFrame:
    """Refine saved centers on the current embeddings, preserving cluster ids so downstream references stay valid.

    vectors: path to the product embeddings
    model: path to the clustering model
    new_model: output path for the refined cluster centers
    max_iterations: maximum number of center updates
    """
    refined_df = clustering.refine_centers(
        load_vectors(spark, vectors), load_centers(spark, model), max_iterations
    )
    return save_centers(
        refined_df, new_model, ClusterSettings(refined_df.count(), max_iterations)
    )


def list_clusters(
    spark: SparkSession,
    *,
    vectors: str,
    model: str,
    catalog: str,
    length: int = DEFAULT_TOP_K,
    cluster: int | None = None,
    by_name: bool = True,
    catalogued_only: bool = False,
) -> DataFrame:
    """Assign each product to its nearest saved center, and list the first products in each cluster.

    vectors: path to the product embeddings
    model: path to the clustering model
    catalog: path to the product catalog
    length: number of products to list per cluster
    cluster: list this cluster only
    by_name: order by name instead of by id
    catalogued_only: exclude products missing from the catalog
    """
    assignments_df = clustering.assign_clusters(
        load_vectors(spark, vectors), load_centers(spark, model)
    )
    if cluster is not None:
        assignments_df = assignments_df.filter(col("cluster_id") == cluster)
    catalog_df = read_catalog(spark, catalog)
    return list_members(
        assignments_df,
        catalog_df,
        length,
        by_name=by_name,
        catalogued_only=catalogued_only,
    )


def fit_two_levels(
    spark: SparkSession,
    *,
    vectors: str,
    catalog: str,
    parent: int = PARENT_CLUSTER,
    subclusters: int = SUBCLUSTERS,
    label_all: bool = False,
    settings: ClusterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cluster the products, split one cluster into subclusters, and report each subcluster's first products by name.

    vectors: path to the product embeddings
    catalog: path to the product catalog
    parent: id of the cluster to split
    subclusters: number of subclusters
    label_all: also assign products outside the parent cluster to their nearest subcluster
    """
    vectors_df = load_vectors(spark, vectors)
    catalog_df = read_catalog(spark, catalog)
    centers_df = clustering.fit_centers(vectors_df, settings)
    subcluster_settings = replace(settings, n_clusters=subclusters)
    assignments_df = clustering.split_one_cluster(
        vectors_df, centers_df, parent, subcluster_settings, label_all
    )
    subclustered_df = assignments_df.filter(col("subcluster_id").isNotNull())
    members_df = list_members(
        subclustered_df,
        catalog_df,
        DEFAULT_TOP_K,
        group="subcluster_id",
        catalogued_only=True,
    )
    report(
        f"subgroups of cluster {parent}",
        members_df.orderBy("subcluster_id", "position"),
    )
    return with_names(assignments_df, catalog_df).select(
        "product_id", "name", "cluster_id", "subcluster_id"
    )


def _fit_and_assign(
    vectors_df: DataFrame, vector_col: str, model_path: str, settings: ClusterSettings
) -> DataFrame:
    spark = vectors_df.sparkSession
    save_centers(
        clustering.fit_centers(vectors_df, settings, vector_col), model_path, settings
    )
    if load_settings(spark, model_path, ClusterSettings) != settings:
        raise RuntimeError(
            f"the settings saved at {model_path} differ from those of the fit"
        )
    return clustering.assign_clusters(
        vectors_df, load_centers(spark, model_path), vector_col
    )
