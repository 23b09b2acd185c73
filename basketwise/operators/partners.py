"""Frequently-bought-together products, ranked by basket co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    struct,
)

from basketwise.operators import cooccurrence
from basketwise.operators.baskets import basket_lines
from basketwise.operators.ordering import top_per_group
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize


def top_partners(sales: DataFrame, k: int) -> DataFrame:
    """Return each product's ``k`` most frequent partners and their ``share`` of its baskets. Lower ids win ties."""
    baskets = cooccurrence.build_basket_itemsets(basket_lines(sales))
    basket_items = baskets.short.select(
        explode("products").alias("product_id"), "n_baskets"
    )
    pairs = cooccurrence.count_short_basket_pairs(baskets.short)
    if baskets.long is None:
        pairs = _symmetrize_pairs(pairs)
    else:
        basket_items = basket_items.union(baskets.long.select("product_id", lit(1)))
        pairs = _count_candidate_pairs(
            _symmetrize_pairs(materialize(pairs)), baskets.long, k
        )

    basket_counts = basket_items.groupBy("product_id").agg(
        F.sum("n_baskets").alias("n_baskets")
    )
    share = col("n_together") / col("n_baskets")
    top_pairs = _top_k_pairs(pairs, k).join(basket_counts, "product_id")
    return top_pairs.select(
        "product_id", "rank", "partner_id", "n_together", share.alias("share")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    forward = struct("product_id", "partner_id")
    backward = struct(
        col("partner_id").alias("product_id"), col("product_id").alias("partner_id")
    )
    return pairs.select(inline(array(forward, backward)), "n_together")


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["product_id"], [desc("n_together"), "partner_id"], k)


def _count_candidate_pairs(
    short_pairs: DataFrame, long_baskets: DataFrame, k: int
) -> DataFrame:
    """Compute full co-occurrence counts for all pairs that could be in a product's top ``k``.

    A partner must reach the product's pruning threshold (``bar``), its k-th highest count in the short baskets.
    """
    top_pairs = materialize(_top_k_pairs(short_pairs, k))
    thresholds = top_pairs.filter(col("rank") == k).select(
        "product_id", col("n_together").alias("bar")
    )
    product_stats = materialize(
        cooccurrence.long_basket_product_stats(long_baskets)
        .join(thresholds, "product_id", "left")
        .fillna({"bar": 0})
    )
    candidates = cooccurrence.find_candidate_pairs(
        short_pairs,
        _long_basket_only_partners(long_baskets, product_stats, k),
        product_stats,
    )
    return cooccurrence.add_long_basket_counts(
        top_pairs.drop("rank"), candidates, long_baskets
    )


def _long_basket_only_partners(
    long_baskets: DataFrame, product_stats: DataFrame, k: int
) -> DataFrame:
    """Find partners that could reach a product's top ``k`` without co-occurring in any short basket.

    The product's long-basket count must reach its threshold, and the partner must be in its top ``k`` by long
    baskets alone. Products with the same signature share that ranking, so it is computed for one representative.
    They also tie in every other product's ranking, so only their lowest ids are eligible as partners.
    """
    qualifying_products = product_stats.filter(col("n_long") >= col("bar"))
    representatives = qualifying_products.groupBy("signature", "in_longest").agg(
        F.min("product_id").alias("product_id")
    )
    eligible_partners = top_per_group(
        product_stats, ["signature"], ["product_id"], k + 1
    )
    top_pairs = _top_k_pairs(
        cooccurrence.count_long_basket_pairs(
            long_baskets, representatives, eligible_partners
        ),
        k + 1,
    ).join(representatives, "product_id")
    partners = join_lookup(
        qualifying_products,
        top_pairs.select("signature", "partner_id"),
        "signature",
        spread_by=["product_id"],
    )

    # Partners that co-occur only in the longest basket also tie, so only the lowest ids are needed.
    lowest_ids = (
        product_stats.filter("in_longest")
        .orderBy("product_id")
        .limit(k + 1)
        .agg(collect_list("product_id"))
    )
    tied_partners = qualifying_products.filter("in_longest").withColumn(
        "lowest", lowest_ids.scalar()
    )
    partners = partners.select("product_id", "partner_id").union(
        tied_partners.select("product_id", explode("lowest"))
    )
    return partners.filter(col("product_id") != col("partner_id"))
