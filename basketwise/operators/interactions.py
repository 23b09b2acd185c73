"""Build a sparse customer-product interaction matrix from sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    sort_array,
    struct,
    transform,
    when,
)

from basketwise.functions.dates import week_number
from basketwise.operators.skew import join_lookup

INTERACTION_KEYS = ("contact_id", "product_id")


def to_interactions(sales: DataFrame) -> DataFrame:
    """Convert each sales line to an implicit rating.

    Any non-null quantity counts as 1, because the rating should reflect interest rather than pack size.
    """
    return sales.select(
        "line_id",
        "sale_date_date",
        col("contact_id").alias("user_id"),
        col("product_id").alias("item_id"),
        when(col("quantity").isNotNull(), 1.0).alias("quantity"),
        week_number().alias("week_of_year"),
    )


def rated_lines(sales: DataFrame) -> DataFrame:
    """Return the lines that count as ratings: those with a non-null quantity, even if zero or negative."""
    return sales.filter(col("quantity").isNotNull())


def count_interactions(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Count sales lines as ``n_lines`` per customer, product and any extra ``group_cols``."""
    return sales.groupBy(*INTERACTION_KEYS, *group_cols).agg(
        count("*").alias("n_lines")
    )


def collect_histories(sales: DataFrame) -> DataFrame:
    """Collect each customer's purchased product ids into the sorted array ``actual``, keeping duplicates.

    Only one count per product is shuffled for each customer; duplicates are expanded after the aggregation.
    """
    product_counts = sort_array(collect_list(struct("product_id", "n_lines")))
    repeated_ids = transform(
        product_counts,
        lambda entry: array_repeat(entry["product_id"], entry["n_lines"].cast("int")),
    )
    return (
        count_interactions(sales)
        .groupBy(col("contact_id").alias("user_id"))
        .agg(
            flatten(repeated_ids).alias("actual"),
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_products"),
        )
    )


def filter_sales_by_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the sales lines whose customer is in ``customers``, without duplicating any."""
    customer_ids = customers.select("contact_id").distinct()
    return join_lookup(
        sales, customer_ids, "contact_id", "left_semi", spread_by=["line_id"]
    ).select(sales.columns)


def best_sellers(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by total ``n_lines``, breaking ties by lowest id."""
    totals = counts.groupBy("product_id").agg(F.sum("n_lines").alias("n_lines"))
    return totals.orderBy(desc("n_lines"), "product_id").limit(k)
