"""Product clusters and customer segments."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.jobs import clusters as jobs
from basketwise.jobs.embeddings import build_product_groups
from basketwise.models import ClusterSettings
from basketwise.operators import cluster_reports, clustering
from basketwise.sources.saved_models import load_centers, load_vectors
from basketwise.sources.scratch import new_scratch_path
from basketwise.sources.tables import load, table_path

TOP_CLUSTERS_PER_CUSTOMER = 3
SAMPLE_LENGTH = 6


def train_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the product vectors for each k from 5 to 199, and save the model selected by silhouette score."""
    return jobs.choose_clusters(
        spark, vectors=data_dir, model=new_scratch_path(spark, "clusters")
    )


def fit_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a 21-cluster model, and assign every product to a cluster."""
    return jobs.fit_clusters(
        spark, vectors=data_dir, model=new_scratch_path(spark, "clusters")
    )


def cluster_products_two_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the products into 21 clusters, and split one cluster into 8 subclusters."""
    return jobs.fit_two_levels(
        spark, vectors=data_dir, catalog=table_path(data_dir, "product_catalog")
    )


def baskets_to_named_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on all baskets, cluster them and add product names."""
    return build_product_groups(
        spark,
        sales=table_path(data_dir, "receipt_lines"),
        catalog=table_path(data_dir, "product_catalog"),
        vectors=new_scratch_path(spark, "vectors"),
        model=new_scratch_path(spark, "clusters"),
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into 21 segments using their saved latent factors."""
    return jobs.fit_segments(
        spark, recommender=data_dir, model=new_scratch_path(spark, "segments")
    )


def assign_product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every product to its nearest saved cluster centre."""
    return clustering.assign_clusters(*_load_vectors_and_centers(spark, data_dir))


def list_cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the first 15 products of every saved cluster, sorted by name."""
    return jobs.list_clusters(
        spark,
        vectors=data_dir,
        model=data_dir,
        catalog=table_path(data_dir, "product_catalog"),
    )


def sample_catalogued_cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview six catalogued products from every saved cluster, without sorting by name."""
    return jobs.list_clusters(
        spark,
        vectors=data_dir,
        model=data_dir,
        catalog=table_path(data_dir, "product_catalog"),
        length=SAMPLE_LENGTH,
        by_name=False,
        catalogued_only=True,
    )


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cluster and overall silhouette scores for the saved product clusters."""
    return clustering.silhouette_by_cluster(*_load_vectors_and_centers(spark, data_dir))


def refine_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved cluster centres from the current vectors, preserving cluster IDs."""
    return jobs.refine_clusters(
        spark,
        vectors=data_dir,
        model=data_dir,
        new_model=new_scratch_path(spark, "clusters"),
    )


def subcluster_all_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a two-level product hierarchy by splitting every saved cluster into 8 subclusters."""
    return clustering.split_all_clusters(
        *_load_vectors_and_centers(spark, data_dir), ClusterSettings(jobs.SUBCLUSTERS)
    )


def cluster_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each saved cluster's sales, customer count and top category."""
    sales = load(spark, data_dir, "receipt_lines")
    centers = load_centers(spark, data_dir)
    return cluster_reports.category_profile(
        sales, assign_product_clusters(spark, data_dir), centers
    )


def customer_cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's top three product clusters by number of sales lines."""
    sales = load(spark, data_dir, "receipt_lines")
    return cluster_reports.top_clusters_per_customer(
        sales, assign_product_clusters(spark, data_dir), TOP_CLUSTERS_PER_CUSTOMER
    )


def _load_vectors_and_centers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_vectors(spark, data_dir), load_centers(spark, data_dir)
