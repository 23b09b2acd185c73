"""Catalogue coverage and popularity bias metrics for a model's recommendations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    try_divide,
    when,
    zeroifnull,
)

from basketwise.operators.ordering import number_rows
from basketwise.sources.scratch import materialize

# The top 1/N of products by line count, rounded up, are best sellers.
BEST_SELLER_ONE_IN = 100


def compute_exposure_metrics(
    recommendations: DataFrame, products: DataFrame, sales_counts: DataFrame
) -> DataFrame:
    """Return a one-row summary of how ``recommendations`` are distributed over a model's ``products``.

    ``sales_counts`` has ``n_lines`` per product. ``gini`` is 0 if all products are recommended equally often, and
    approaches 1 if one product gets every recommendation. ``gini``, ``bestseller_share`` and ``unsold_share`` are null
    if there are no recommendations.
    """
    exposure_counts = recommendations.groupBy("product_id").agg(
        count("*").alias("n_entries")
    )
    product_stats = (
        products.select("product_id")
        .join(exposure_counts, "product_id", "left")
        .join(sales_counts, "product_id", "left")
    )
    ranked = number_rows(
        materialize(product_stats.fillna(0)), [desc("n_lines"), "product_id"], "place"
    )
    is_best_seller = (col("place") - 1) * BEST_SELLER_ONE_IN < ranked.count()
    histogram = ranked.groupBy("n_entries").agg(
        count("*").alias("n"),
        count_if(is_best_seller).alias("n_best"),
        count_if(col("n_lines") == 0).alias("n_unsold"),
    )
    # An unpartitioned window is safe here: N recommendations give only O(sqrt(N)) distinct exposure counts.
    ascending_window = Window.orderBy("n_entries")
    exposure = col("n_entries")
    n_at_or_below = F.sum("n").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    n_at_or_above = F.sum("n").over(
        Window.orderBy(exposure.desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    gini_terms = histogram.withColumn(
        "gap", exposure.cast("double") * col("n") * (n_at_or_below - n_at_or_above)
    )
    total_exposure = F.sum(exposure * col("n"))
    return gini_terms.agg(
        zeroifnull(F.sum("n")).alias("n_products"),
        zeroifnull(F.sum(when(exposure > 0, col("n")))).alias("n_offered"),
        zeroifnull(total_exposure).alias("n_entries"),
        try_divide(F.sum("gap") / F.sum("n"), total_exposure).alias("gini"),
        try_divide(F.sum(exposure * col("n_best")), total_exposure).alias(
            "bestseller_share"
        ),
        try_divide(F.sum(exposure * col("n_unsold")), total_exposure).alias(
            "unsold_share"
        ),
    )
