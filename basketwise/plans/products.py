"""Related-product queries: embeddings, nearest neighbours and exact basket co-occurrence counts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketwise.jobs import embeddings as jobs
from basketwise.operators import similarity
from basketwise.operators.embeddings import vocabulary
from basketwise.operators.frequent_sets import find_frequent_itemsets
from basketwise.operators.partners import top_partners
from basketwise.operators.serving import CHECKOUT_OFFERS, DEFAULT_LIST_LENGTH
from basketwise.sources.saved_models import load_vectors
from basketwise.sources.scratch import new_scratch_path
from basketwise.sources.tables import load, table_path

# Minimum basket count and minimum support (share of all baskets) an itemset needs to qualify as a bundle.
BUNDLE_BASKETS = 10
BUNDLE_SUPPORT = Fraction(1, 5000)


def train_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the customers, rebuild their baskets, train product embeddings and save the model."""
    return jobs.train_embeddings(
        spark,
        sales=table_path(data_dir, "receipt_lines"),
        model=new_scratch_path(spark, "vectors"),
        validation_baskets=new_scratch_path(spark, "validation-baskets"),
    )


def backtest_product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings and evaluate their nearest neighbours on the baskets of held-out customers."""
    return jobs.backtest_embeddings(spark, sales=table_path(data_dir, "receipt_lines"))


def baskets_to_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings on all baskets, and publish each product's three nearest neighbours with their names."""
    return jobs.build_related_products(
        spark,
        sales=table_path(data_dir, "receipt_lines"),
        catalog=table_path(data_dir, "product_catalog"),
        model=new_scratch_path(spark, "vectors"),
        target=new_scratch_path(spark, "neighbours"),
    )


def embedding_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products that meet the minimum count by frequency, and flag whether each has a saved embedding."""
    vocab = vocabulary(
        load(spark, data_dir, "receipt_lines"), jobs.DEFAULT_SETTINGS.min_lines
    )
    embedded_products = load_vectors(spark, data_dir).select(
        "product_id", lit(True).alias("has_vector")
    )
    flagged_vocab = vocab.join(embedded_products, "product_id", "left").fillna(
        {"has_vector": False}
    )
    return flagged_vocab.select(
        "product_id", "position", "n_lines", "n_baskets", "has_vector"
    )


def similar_products_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every product with a saved embedding."""
    return similarity.neighbours(load_vectors(spark, data_dir), DEFAULT_LIST_LENGTH)


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per product, searching only a small subset of the catalogue."""
    return similarity.neighbours(
        load_vectors(spark, data_dir), DEFAULT_LIST_LENGTH, approximate=True
    )


def basket_addon_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the three products most similar to the combined embedding of each request's scanned products."""
    requests = load(spark, data_dir, "checkout_requests")
    return similarity.addon_offers(
        requests, load_vectors(spark, data_dir), CHECKOUT_OFFERS
    )


def customer_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's vector as the mean embedding of the products they bought."""
    return similarity.mean_customer_vectors(
        load(spark, data_dir, "receipt_lines"), load_vectors(spark, data_dir)
    )


def validate_neighbours_on_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's hit rate: how often one of its three nearest neighbours is in the same basket."""
    sales = load(spark, data_dir, "receipt_lines")
    return similarity.neighbour_hit_rates(
        sales, load_vectors(spark, data_dir), CHECKOUT_OFFERS
    )


def bought_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for every product, the three products most often bought together with it."""
    return top_partners(load(spark, data_dir, "receipt_lines"), CHECKOUT_OFFERS)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets, as candidates for bundled offers."""
    return find_frequent_itemsets(
        load(spark, data_dir, "receipt_lines"), BUNDLE_BASKETS, BUNDLE_SUPPORT
    )


def embed_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing product embeddings by averaging basket context vectors, then assign clusters and neighbours."""
    sales_path = table_path(data_dir, "receipt_lines")
    model_path = new_scratch_path(spark, "vectors")
    return jobs.extend_embeddings(
        spark, sales=sales_path, vectors=data_dir, clusters=data_dir, model=model_path
    )
