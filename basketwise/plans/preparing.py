"""Prepare training data from sales: splits, interactions, purchase histories and baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from basketwise.jobs.exploring import split_customers
from basketwise.jobs.reporting import report
from basketwise.operators import splits
from basketwise.operators.baskets import collect_baskets
from basketwise.operators.interactions import (
    collect_histories,
    filter_sales_by_customers,
    to_interactions,
)
from basketwise.sources.scratch import new_scratch_path
from basketwise.sources.tables import load, table_path


def split_interactions_by_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sales to implicit ratings, and label them as before or within the training window by week number."""
    return splits.label_by_week_number(
        to_interactions(load(spark, data_dir, "receipt_lines"))
    )


def split_by_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dated sales as before or within the last 15 calendar weeks, handling year boundaries."""
    labelled = splits.label_by_calendar_week(load(spark, data_dir, "receipt_lines"))
    return labelled.select("line_id", "week_start", "weeks_back", "period")


def split_rows_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales lines deterministically into training (90%) and test (10%) sets, and report the split sizes."""
    split_sales = splits.hold_out_lines(load(spark, data_dir, "receipt_lines"))
    report("line split", split_sales.groupBy("side").agg(count("*").alias("n_lines")))
    return split_sales.select("line_id", "contact_id", "product_id", "side")


def split_customers_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic training (90%) and validation (10%) split by customer, and return the assignments."""
    split_sales = split_customers(
        spark,
        sales=table_path(data_dir, "receipt_lines"),
        target=new_scratch_path(spark, "split"),
    )
    return splits.count_lines_by_customer_and_split(split_sales).select(
        "contact_id", "n_lines", "side"
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and lines per split for both holdout methods, to reconcile them with the full dataset."""
    sales = load(spark, data_dir, "receipt_lines")
    line_summary = splits.summarize_splits(splits.hold_out_lines(sales)).select(
        lit("lines").alias("split"), "*"
    )
    return line_summary.union(
        splits.summarize_splits(splits.hold_out_customers(sales)).select(
            lit("customers"), "*"
        )
    )


def sales_for_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full sales history of the customers in the checkout requests."""
    return filter_sales_by_customers(
        load(spark, data_dir, "receipt_lines"),
        load(spark, data_dir, "checkout_requests"),
    )


def purchase_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the products that each customer bought in the training window, including duplicates."""
    return collect_histories(
        splits.recent_lines(load(spark, data_dir, "receipt_lines"))
    )


def rebuild_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild baskets by grouping sales lines by day, shop and customer."""
    return collect_baskets(load(spark, data_dir, "receipt_lines"))
