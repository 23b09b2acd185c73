"""Reports on the products and customers of each product cluster. ``assignments`` is ``product_id, cluster_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct

from basketwise.operators.catalog import with_names
from basketwise.operators.ordering import top_per_group
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize


def list_members(
    assignments: DataFrame,
    catalog: DataFrame,
    limit: int,
    *,
    group: str = "cluster_id",
    by_name: bool = True,
    catalogued_only: bool = False,
) -> DataFrame:
    """Return the first ``limit`` products of each group, ordered by display name (nulls first) or by id.

    ``cluster_size`` counts all products in the group, including those not returned.
    """
    assignments = materialize(assignments.select("product_id", group))
    named_products = with_names(
        assignments, catalog, how="inner" if catalogued_only else "left"
    )
    top_products = top_per_group(
        named_products,
        [group],
        ["name", "product_id"] if by_name else ["product_id"],
        limit,
        "position",
    )
    sizes = assignments.groupBy(group).agg(count("*").alias("cluster_size"))
    return top_products.join(sizes, group).select(
        group, "position", "product_id", "name", "cluster_size"
    )


def category_profile(
    sales: DataFrame, assignments: DataFrame, centers: DataFrame
) -> DataFrame:
    """Return each cluster's product, line and customer counts, and its top category by line count."""
    assignments = materialize(assignments.select("product_id", "cluster_id"))
    product_counts = assignments.groupBy("cluster_id").agg(
        count("*").alias("n_products")
    )
    customer_counts = (
        _count_customer_cluster_lines(sales, assignments)
        .groupBy("cluster_id")
        .agg(count("*").alias("n_customers"))
    )
    category_stats = (
        sales.groupBy("product_id", "product_category_id")
        .count()
        .join(assignments, "product_id")
        .groupBy("cluster_id", "product_category_id")
        .agg(F.sum("count").alias("n"))
        .groupBy("cluster_id")
        .agg(
            F.sum("n").alias("n_lines"),
            min_by(
                "product_category_id", struct(-col("n"), "product_category_id")
            ).alias("top_category_id"),
            (F.max("n") / F.sum("n")).alias("top_category_share"),
        )
    )
    profile = centers.select("cluster_id")
    for stats in (product_counts, customer_counts, category_stats):
        profile = profile.join(stats, "cluster_id", "left")
    count_cols = ["n_products", "n_lines", "n_customers"]
    return profile.fillna(0, count_cols).select(
        "cluster_id", *count_cols, "top_category_id", "top_category_share"
    )


def top_clusters_per_customer(
    sales: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top ``k`` clusters by line count, with their share of the customer's clustered lines."""
    counts = _count_customer_cluster_lines(
        sales, materialize(assignments.select("product_id", "cluster_id"))
    )
    # Each window partition has at most one row per cluster, regardless of the customer's line count.
    shares = counts.withColumn(
        "share",
        col("n_lines") / F.sum("n_lines").over(Window.partitionBy("contact_id")),
    )
    ranked = top_per_group(shares, ["contact_id"], [desc("n_lines"), "cluster_id"], k)
    return ranked.select("contact_id", "rank", "cluster_id", "n_lines", "share")


def _count_customer_cluster_lines(
    sales: DataFrame, assignments: DataFrame
) -> DataFrame:
    clustered_sales = join_lookup(
        sales, assignments, "product_id", spread_by=["line_id"]
    )
    return clustered_sales.groupBy("contact_id", "cluster_id").agg(
        count("*").alias("n_lines")
    )
