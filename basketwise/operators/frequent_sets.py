"""Frequent itemset mining for products that are bought together.

Itemsets grow by one product per iteration, in ascending id order, so each is a ``prefix`` plus a ``last`` product.
Baskets are kept as prefix projections: a frequent ``prefix`` that they contain, and the remaining products (``rest``)
that could extend it. Each iteration is an aggregation and a join, so unlike in FP-growth, no task needs all the
baskets of one product.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from basketwise.functions.lists import slice_after, empty_id_array
from basketwise.operators import cooccurrence
from basketwise.operators.baskets import BASKET_KEYS, basket_lines
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Find all itemsets of two or more products that meet both ``min_baskets`` and the ``min_support`` fraction."""
    if min_baskets < 2:
        raise ValueError("a frequent set must lie in at least two baskets")
    lines = basket_lines(sales)
    total_baskets = lines.select(*BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, ceil(total_baskets * min_support))
    frequent_products = materialize(
        lines.groupBy("product_id")
        .count()
        .filter(col("count") >= min_count)
        .select("product_id")
    )
    baskets = cooccurrence.build_basket_itemsets(
        join_lookup(
            lines, frequent_products, "product_id", "left_semi", spread_by=["line_id"]
        )
    )

    itemsets, projections = _frequent_pairs(baskets, min_count)
    levels = [itemsets]
    while not (extensions := _prefix_extensions(itemsets)).isEmpty():
        projections = join_lookup(projections, extensions, "prefix", spread_by=["rest"])
        projections = projections.withColumn(
            "rest", array_intersect("extensions", "rest")
        )
        projections = materialize(_count_support(_extend_prefixes(projections), "rest"))
        itemsets = materialize(
            _count_support(
                projections.withColumn("last", explode("rest")), "last", min_count
            )
        )
        levels.append(itemsets)

    products = array_append("prefix", col("last"))
    return reduce(DataFrame.union, levels).select(
        array_join(products.cast("array<string>"), ",").alias("product_set"),
        size(products).alias("n_products"),
        "n_baskets",
        try_divide("n_baskets", lit(total_baskets)).alias("support"),
    )


def _frequent_pairs(
    baskets: cooccurrence.BasketItemsets, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent 2-itemsets and the basket projections for all single-product prefixes."""
    pairs = cooccurrence.count_short_basket_pairs(baskets.short)
    root_projections = baskets.short.withColumns(
        {"prefix": empty_id_array(), "rest": col("products")}
    )
    projections = _extend_prefixes(root_projections)
    if baskets.long is not None:
        pairs, long_projections = _merge_long_basket_pairs(
            materialize(pairs), baskets.long, min_count
        )
        projections = projections.unionByName(long_projections)
    itemsets = pairs.filter(col("n_together") >= min_count).select(
        array("product_id"), "partner_id", "n_together"
    )
    return materialize(itemsets.toDF("prefix", "last", "n_baskets")), projections


def _merge_long_basket_pairs(
    short_pairs: DataFrame, long_baskets: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return exact counts for the pairs that could reach ``min_count``, and their long-basket projections."""
    product_stats = materialize(
        cooccurrence.long_basket_product_stats(long_baskets).withColumn(
            "bar", lit(min_count)
        )
    )
    frequent_products = product_stats.filter(col("n_long") >= min_count)
    frequent_in_long = cooccurrence.count_long_basket_pairs(
        long_baskets, frequent_products, frequent_products
    ).filter((col("n_together") >= min_count) & (col("product_id") < col("partner_id")))
    candidate_pairs = cooccurrence.find_candidate_pairs(
        short_pairs, frequent_in_long, product_stats
    )
    projections = (
        cooccurrence.match_pairs_to_long_baskets(candidate_pairs, long_baskets)
        .groupBy(*BASKET_KEYS, "product_id")
        .agg(collect_list("partner_id").alias("rest"))
        .select(array("product_id").alias("prefix"), "rest", lit(1).alias("n_baskets"))
    )
    frequent_in_short = short_pairs.filter(col("n_together") >= min_count)
    return (
        cooccurrence.add_long_basket_counts(
            frequent_in_short, candidate_pairs, long_baskets
        ),
        projections,
    )


def _prefix_extensions(itemsets: DataFrame) -> DataFrame:
    """Collect the sorted products that extend each prefix. At least two are needed to form a larger itemset."""
    extensions = itemsets.groupBy("prefix").agg(
        sort_array(collect_list("last")).alias("extensions")
    )
    return extensions.filter(size("extensions") > 1)


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend ``prefix`` with each product of the sorted ``rest``, keeping any non-empty suffix as the new ``rest``."""
    exploded = projections.select("*", posexplode("rest").alias("index", "next"))
    return exploded.filter(col("index") + 1 < size("rest")).select(
        array_append("prefix", col("next")).alias("prefix"),
        slice_after("rest", "index").alias("rest"),
        "n_baskets",
    )


def _count_support(
    projections: DataFrame, column: str, min_count: int = 1
) -> DataFrame:
    counts = projections.groupBy("prefix", column).agg(
        F.sum("n_baskets").alias("n_baskets")
    )
    return counts.filter(col("n_baskets") >= min_count)
