"""Run each streaming job until all available input is processed, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators.exports import POSITION, SALE_COLUMNS
from basketwise.sources.scratch import new_scratch_path
from basketwise.sources.tables import table_path
from basketwise.streaming import checkout, loading, sales


def stream_ingest_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export lines into the cleaned sales table exactly once, even when files are redelivered."""
    sales_df = loading.stream_sales(
        spark,
        export=table_path(data_dir, "export_lines"),
        store=new_scratch_path(spark, "sales"),
        quarantine=new_scratch_path(spark, "quarantine"),
    )
    return sales_df.select(*POSITION, *SALE_COLUMNS)


def stream_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order product dictionary rows into a copy of the catalogue."""
    return loading.stream_catalog(
        spark,
        dictionary=table_path(data_dir, "product_dict"),
        initial=table_path(data_dir, "product_catalog"),
        catalog=new_scratch_path(spark, "catalog"),
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def stream_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales lines into baskets, merging late-arriving lines into existing baskets."""
    return sales.stream_baskets(
        spark, sales=_sales_path(data_dir), target=new_scratch_path(spark, "baskets")
    )


def stream_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer-product matrix for the next training run."""
    return sales.stream_matrix(
        spark, sales=_sales_path(data_dir), target=new_scratch_path(spark, "matrix")
    )


def stream_daily_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily data quality metrics for incoming sales."""
    return sales.stream_daily_profile(
        spark,
        sales=_sales_path(data_dir),
        target=new_scratch_path(spark, "daily-profile"),
    )


def stream_weekly_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming sales with the saved recommender, and track its error and cold starts by week."""
    target = new_scratch_path(spark, "model-error")
    return sales.stream_model_error(
        spark, sales=_sales_path(data_dir), recommender=data_dir, target=target
    )


def stream_checkout_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate offers for each incoming checkout request exactly once."""
    requests = table_path(data_dir, "checkout_requests")
    target = new_scratch_path(spark, "responses")
    return checkout.stream_responses(
        spark, requests=requests, recommender=data_dir, vectors=data_dir, target=target
    )


def stream_offer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stream of shown offers to the sales stream to find conversions."""
    offers = table_path(data_dir, "offer_log")
    target = new_scratch_path(spark, "conversions")
    return checkout.stream_conversions(
        spark, offers=offers, sales=_sales_path(data_dir), target=target
    )


def _sales_path(data_dir: str) -> str:
    return table_path(data_dir, "receipt_lines")
