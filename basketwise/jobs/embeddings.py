"""Jobs that train product embeddings on baskets and build the tables derived directly from them."""

from dataclasses import asdict
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when, zeroifnull

from basketwise.functions.lists import or_empty
from basketwise.jobs.clusters import fit_clusters
from basketwise.jobs.reporting import report
from basketwise.models import ClusterSettings, EmbeddingSettings, vector_width
from basketwise.operators.baskets import BASKET_KEYS, basket_lines
from basketwise.operators.catalog import with_names
from basketwise.operators.clustering import assign_clusters
from basketwise.operators.embeddings import (
    learn_from_sentences,
    learn_vectors,
    sentences,
    store_sentences,
    vectors_from_contexts,
)
from basketwise.operators.recommending import as_lists
from basketwise.operators.search import VectorSearch
from basketwise.operators.serving import CHECKOUT_OFFERS
from basketwise.operators.similarity import (
    neighbour_hit_rates,
    neighbour_sets,
    neighbours,
)
from basketwise.operators.splits import hold_out_customers, summarize_splits
from basketwise.session import run_concurrently
from basketwise.sources.catalog import read_catalog
from basketwise.sources.commits import current_version, publish, list_versions
from basketwise.sources.saved_models import (
    verify_saved_table,
    load_centers,
    load_report,
    load_vectors,
    save_vectors,
)
from basketwise.sources.scratch import (
    materialize,
    materialize_and_release,
    scratch_scope,
)
from basketwise.sources.tables import read_sales

DEFAULT_SETTINGS = EmbeddingSettings()


@scratch_scope()
def train_embeddings(
    spark: SparkSession,
    *,
    sales: str,
    model: str,
    validation_baskets: str | None = None,
    settings: EmbeddingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train product embeddings on the training baskets of a 90/10 customer split, then save and verify them.

    sales: path to the sales table
    model: output path for the embeddings
    validation_baskets: output path for the held-out customers' baskets; very long baskets are split into chunks
    """
    sales_df = read_sales(spark, sales)

    def train() -> DataFrame:
        splits_df = hold_out_customers(
            sentences(basket_lines(sales_df), settings.window)
        )
        # Training does not use the basket keys, so store them only for the validation baskets that are published.
        masked_keys = {
            key: when(col("side") == "validation", col(key)) for key in BASKET_KEYS
        }
        baskets_df = store_sentences(splits_df.withColumns(masked_keys))
        train_df, validation_df = (
            baskets_df.filter(col("side") == split).drop("side")
            for split in ("train", "validation")
        )
        publish_tasks = (
            [partial(publish, validation_df, validation_baskets)]
            if validation_baskets
            else []
        )
        return run_concurrently(
            spark, [partial(learn_from_sentences, train_df, settings), *publish_tasks]
        )[0]

    report_split_sizes = partial(
        report, "customer split", summarize_splits(hold_out_customers(sales_df))
    )
    vectors_df, split_sizes = run_concurrently(spark, [train, report_split_sizes])
    saved_df = save_vectors(vectors_df, model, settings, split_sizes)
    verify_saved_table(vectors_df, saved_df)
    return saved_df


def backtest_embeddings(
    spark: SparkSession,
    *,
    sales: str,
    length: int = CHECKOUT_OFFERS,
    settings: EmbeddingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train embeddings on the training customers, and compute the nearest-neighbor hit rate on each split's baskets.

    sales: path to the sales table
    length: number of neighbors per product
    """
    splits_df = hold_out_customers(read_sales(spark, sales))
    vectors_df = materialize_and_release(
        partial(learn_vectors, splits_df.filter(col("side") == "train"), settings)
    )
    neighbors_df = neighbour_sets(vectors_df, length)

    def evaluate_split(split: str) -> DataFrame:
        hit_rates_df = neighbour_hit_rates(
            splits_df.filter(col("side") == split), vectors_df, length, neighbors_df
        )
        n_trials = zeroifnull(F.sum("n_baskets"))
        n_hits = zeroifnull(F.sum("n_hits"))
        return hit_rates_df.agg(
            lit(split).alias("side"),
            count("*").alias("n_products"),
            n_trials.alias("n_trials"),
            n_hits.alias("n_hits"),
            try_divide(n_hits, n_trials).alias("hit_rate"),
        )

    train_metrics_df, validation_metrics_df = run_concurrently(
        spark, [partial(evaluate_split, "train"), partial(evaluate_split, "validation")]
    )
    return train_metrics_df.union(validation_metrics_df)


@scratch_scope()
def build_related_products(
    spark: SparkSession,
    *,
    sales: str,
    catalog: str,
    model: str,
    target: str,
    length: int = CHECKOUT_OFFERS,
    settings: EmbeddingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train embeddings on all baskets, and publish each product's nearest neighbors with their names.

    sales: path to the sales table
    catalog: path to the product catalog
    model: output path for the embeddings
    target: output path for the nearest-neighbor table
    length: number of neighbors per product
    """
    vectors_df = save_vectors(
        learn_vectors(read_sales(spark, sales), settings), model, settings
    )
    neighbors_df = neighbours(vectors_df.select("product_id", "vector"), length)
    catalog_df = read_catalog(spark, catalog)
    enriched_df = with_names(
        neighbors_df,
        catalog_df,
        product="neighbour_id",
        name="neighbour_name",
        spread_by=["product_id"],
    )
    return publish(
        enriched_df.select(
            "product_id", "rank", "neighbour_id", "neighbour_name", "similarity"
        ),
        target,
    )


def build_product_groups(
    spark: SparkSession,
    *,
    sales: str,
    catalog: str,
    vectors: str,
    model: str,
    n_clusters: int = ClusterSettings.n_clusters,
    settings: EmbeddingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train embeddings on all baskets, cluster them, and return each product with its name, vector and cluster.

    sales: path to the sales table
    catalog: path to the product catalog
    vectors: output path for the embeddings; an interrupted run resumes from them if arguments and sales are unchanged
    model: output path for the clustering model
    n_clusters: number of clusters
    """
    sales_df = read_sales(spark, sales)
    # A completed run adds a model version, so this signature can only match that of an interrupted run.
    run_signature = {
        "sales_files": sha256(
            "\n".join(sorted(sales_df.inputFiles())).encode()
        ).hexdigest(),
        "sales_bytes": current_version(spark, sales).size(),
        "settings": asdict(settings),
        "n_clusters": n_clusters,
        "model": model,
        "after_version": max(list_versions(spark, model), default=0),
    }
    if (
        not list_versions(spark, vectors)
        or load_report(spark, vectors) != run_signature
    ):
        with scratch_scope():
            save_vectors(
                learn_vectors(sales_df, settings), vectors, settings, run_signature
            )
    assignments_df = fit_clusters(
        spark, vectors=vectors, model=model, settings=ClusterSettings(n_clusters)
    )
    clustered_df = load_vectors(spark, vectors).join(assignments_df, "product_id")
    return with_names(clustered_df, read_catalog(spark, catalog)).select(
        "product_id", "name", "vector", "cluster_id"
    )


def extend_embeddings(
    spark: SparkSession,
    *,
    sales: str,
    vectors: str,
    clusters: str,
    model: str,
    window: int = DEFAULT_SETTINGS.window,
    length: int = CHECKOUT_OFFERS,
) -> DataFrame:
    """Infer embeddings, clusters and neighbors for new and rare products from their baskets, without retraining.

    sales: path to the sales table
    vectors: path to the existing product embeddings
    clusters: path to the clustering model
    model: output path for the unchanged existing embeddings plus the inferred ones
    window: context window size, as the maximum distance between line items in a basket
    length: number of neighbors per product, drawn from the existing embeddings
    """
    existing_df = load_vectors(spark, vectors)
    inferred_df = materialize_and_release(
        partial(vectors_from_contexts, read_sales(spark, sales), existing_df, window)
    )
    extended_df = existing_df.union(
        inferred_df.select("product_id", col("vector").cast("array<float>"))
    )
    save_vectors(
        extended_df,
        model,
        EmbeddingSettings(
            dimensions=vector_width(existing_df, "vector"), window=window, min_lines=1
        ),
    )

    queries_df = inferred_df.select("product_id", "vector")
    assignments_df = assign_clusters(queries_df, load_centers(spark, clusters))
    neighbors_df = VectorSearch(existing_df, cosine=True).top_k(
        queries_df.toDF("new_id", "vector"), "vector", length
    )
    neighbor_lists_df = as_lists(
        neighbors_df.withColumnRenamed("match_id", "product_id"), ["new_id"]
    ).toDF("product_id", "neighbours")
    enriched_df = inferred_df.join(assignments_df, "product_id", "left").join(
        neighbor_lists_df, "product_id", "left"
    )
    return enriched_df.select(
        *inferred_df.columns, "cluster_id", or_empty("neighbours")
    )
