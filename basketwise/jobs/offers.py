"""Offer evaluation jobs: audit a model's product exposure before publishing, and predict offer acceptance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, when

from basketwise.jobs.reporting import report
from basketwise.operators import acceptance
from basketwise.operators.exposure import compute_exposure_metrics
from basketwise.operators.serving import CHECKOUT_OFFERS, OfferSource
from basketwise.session import run_concurrently
from basketwise.sources.commits import stage_new_version
from basketwise.sources.saved_models import REPORT_FILE, load_factor_model, load_vectors
from basketwise.sources.scratch import materialize, materialize_and_release
from basketwise.sources.tables import read_sales, read_table

WEIGHTS_FILE = "weights.json"


def audit_exposure(
    spark: SparkSession,
    *,
    sales: str,
    recommender: str,
    vectors: str,
    length: int = CHECKOUT_OFFERS
) -> DataFrame:
    """Measure the catalog coverage and popularity bias of the recommender and the embedding model.

    sales: path to the sales table
    recommender: path to the customer recommender model
    vectors: path to the product embeddings
    length: number of products per recommendation list
    """
    factor_model = load_factor_model(spark, recommender)
    vectors_df = load_vectors(spark, vectors)
    sales_counts_df = materialize(
        read_sales(spark, sales).groupBy("product_id").agg(count("*").alias("n_lines"))
    )

    def audit_source(source: OfferSource, products_df: DataFrame) -> DataFrame:
        return compute_exposure_metrics(
            source.offers(length), products_df, sales_counts_df
        ).select(lit(source.kind).alias("kind"), "*")

    audit_args = zip(
        OfferSource.for_both(factor_model, vectors_df),
        (factor_model.products, vectors_df),
        strict=True,
    )
    customer_metrics_df, product_metrics_df = run_concurrently(
        spark, (partial(audit_source, *args) for args in audit_args)
    )
    return customer_metrics_df.union(product_metrics_df)


def train_acceptance(
    spark: SparkSession,
    *,
    offers: str,
    sales: str,
    recommender: str,
    vectors: str,
    model: str,
    test_days: int = 28
) -> DataFrame:
    """Train and save a purchase probability model for offered products, and evaluate it on a time-based holdout.

    offers: path to the offer impression log
    sales: path to the sales table
    recommender: path to the customer recommender model
    vectors: path to the product embeddings
    model: output path for the weights, which are null unless the training set contains both classes
    test_days: number of days in the test period, which ends on the latest offer date
    """
    offer_log_df = read_table(spark, offers, "offer_log")
    feature_inputs = (
        read_sales(spark, sales),
        load_factor_model(spark, recommender),
        load_vectors(spark, vectors),
    )
    impressions_df = materialize_and_release(
        partial(acceptance.listed_products, offer_log_df, *feature_inputs)
    )
    latest_offer_date = offer_log_df.agg(F.max(col("offered_at").cast("date"))).first()[
        0
    ]
    is_test = datediff(lit(latest_offer_date), "sale_day") < test_days
    splits_df = impressions_df.withColumn(
        "side", when(is_test, "test").otherwise("train")
    )

    weights = acceptance.fit_acceptance_model(splits_df.filter(~is_test))
    losses = report(
        "log loss",
        splits_df.groupBy("side").agg(
            avg(acceptance.log_loss(weights)).alias("log_loss")
        ),
    )
    with stage_new_version(spark, model) as staging_dir:
        (staging_dir / WEIGHTS_FILE).write_json(
            weights and dict(zip(acceptance.WEIGHT_NAMES, weights, strict=True))
        )
        (staging_dir / REPORT_FILE).write_json(losses)
    probability = acceptance.acceptance_probability(weights).alias("probability")
    return splits_df.select(
        "offer_id", "product_id", "side", "bought", *acceptance.FEATURES, probability
    )
