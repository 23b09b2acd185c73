"""Exact basket co-occurrence counts for product pairs.

Only short baskets are exploded into pairs, which bounds the fan-out per line. A long basket, such as a wholesale
order, stays as one row per product and is never collected into an array: it is probed only for the pairs that upper
bounds can't prune.

Pair DataFrames have the columns ``product_id, partner_id, n_together``.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from basketwise.functions.hashing import hash_bucket, every_bucket, fingerprint
from basketwise.functions.lists import slice_after
from basketwise.operators.baskets import (
    BASKET_KEYS,
    basket_members,
    aggregate_baskets,
    split_by_length,
)
from basketwise.operators.skew import join_lookup
from basketwise.session import run_concurrently, shuffle_partitions
from basketwise.sources.scratch import materialize

SHORT_BASKET_LINES = 64
PRODUCTS_PER_LANE = 64
PRODUCT_PAIR = ["product_id", "partner_id"]


@dataclass(frozen=True)
class BasketItemsets:
    """Baskets as product itemsets, split by basket length.

    ``short`` has one row per distinct sorted ``products`` array, with its count in ``n_baskets``.
    ``long`` has one row per basket and product, with ``in_longest`` flagging the basket with the most products. It is
    None if there are no long baskets.
    """

    short: DataFrame
    long: DataFrame | None


def build_basket_itemsets(lines: DataFrame) -> BasketItemsets:
    """Aggregate basket lines into product itemsets."""
    short_lines, long_lines = split_by_length(lines, SHORT_BASKET_LINES)
    itemsets = aggregate_baskets(
        short_lines, sort_array(collect_set("product_id")).alias("products")
    )
    itemsets = itemsets.groupBy("products").agg(count("*").alias("n_baskets"))
    if long_lines is None:
        return BasketItemsets(materialize(itemsets), None)
    jobs = [
        lambda: materialize(itemsets),
        lambda: _flag_longest_basket(materialize(basket_members(long_lines))),
    ]
    return BasketItemsets(*run_concurrently(lines.sparkSession, jobs))


def count_short_basket_pairs(short_baskets: DataFrame) -> DataFrame:
    """Count the product pairs in short baskets, with the lower id first in each pair."""
    return (
        short_baskets.select("*", posexplode("products").alias("index", "product_id"))
        .withColumn("partner_id", explode(slice_after("products", "index")))
        .groupBy(PRODUCT_PAIR)
        .agg(F.sum("n_baskets").alias("n_together"))
    )


def long_basket_product_stats(long_baskets: DataFrame) -> DataFrame:
    """Count each product's long baskets as ``n_long``. Products in exactly the same ones share a ``signature``."""
    return long_baskets.groupBy("product_id").agg(
        count("*").alias("n_long"),
        F.max("in_longest").alias("in_longest"),
        struct(*map(bit_xor, fingerprint(*BASKET_KEYS))).alias("signature"),
    )


def count_long_basket_pairs(
    long_baskets: DataFrame, products: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count long-basket co-occurrences of ``products`` and ``partners``, both rows of ``long_basket_product_stats``.

    The longest basket may contain the whole catalogue. It adds to the counts of pairs that also occur elsewhere, but
    pairs that occur only there are omitted. The other baskets are salted to spread the self-join across tasks.
    """
    other_baskets = long_baskets.filter(~col("in_longest")).drop("in_longest")

    def select_basket_items(product_stats: DataFrame) -> DataFrame:
        return join_lookup(
            other_baskets,
            product_stats.select("product_id", "in_longest"),
            "product_id",
            spread_by=BASKET_KEYS,
        )

    left_items = select_basket_items(products)
    salt_counts = left_items.groupBy(*BASKET_KEYS).agg(
        ceil(count("*") / PRODUCTS_PER_LANE).alias("n_lanes")
    )

    def salt_and_repartition(
        items: DataFrame, salt: Column, *output_cols: str
    ) -> DataFrame:
        with_salt_counts = join_lookup(
            items,
            salt_counts,
            BASKET_KEYS,
            spread_by=["product_id"],
            keys_as_in=long_baskets,
        )
        salted = with_salt_counts.select(
            *BASKET_KEYS, salt, "product_id", "in_longest"
        ).toDF(*BASKET_KEYS, "lane", *output_cols)
        # The join has a high fan-out, so Spark must not coalesce its partitions based on input size.
        return salted.repartition(
            shuffle_partitions(long_baskets.sparkSession), *BASKET_KEYS, "lane"
        )

    left = salt_and_repartition(
        left_items,
        hash_bucket(col("n_lanes"), "product_id"),
        "product_id",
        "in_longest",
    )
    right = salt_and_repartition(
        select_basket_items(partners),
        every_bucket(col("n_lanes")),
        "partner_id",
        "partner_in_longest",
    )
    n_together = count("*") + F.max(col("in_longest") & col("partner_in_longest")).cast(
        "int"
    )
    return (
        left.join(right.hint("merge"), [*BASKET_KEYS, "lane"])
        .groupBy(PRODUCT_PAIR)
        .agg(n_together.alias("n_together"))
    )


def find_candidate_pairs(
    counted: DataFrame, uncounted: DataFrame, product_stats: DataFrame
) -> DataFrame:
    """Return the pairs that could reach their first product's count threshold once long baskets are included.

    The threshold is the ``bar`` column of ``product_stats``. ``counted`` pairs start from their short-basket counts,
    and ``uncounted`` pairs start from 0.
    """
    left_stats = product_stats.select("product_id", "n_long", "bar")
    right_stats = product_stats.select("product_id", "n_long").toDF(
        "partner_id", "partner_n_long"
    )
    pairs = counted.unionByName(
        uncounted.select(*PRODUCT_PAIR, lit(0).alias("n_together"))
    )
    pairs = join_lookup(
        pairs, left_stats, "product_id", spread_by=PRODUCT_PAIR, keys_as_in=counted
    )
    pairs = join_lookup(
        pairs, right_stats, "partner_id", spread_by=PRODUCT_PAIR, keys_as_in=counted
    )
    return materialize(
        pairs.filter(
            col("n_together") + least("n_long", "partner_n_long") >= col("bar")
        )
        .groupBy(
            *PRODUCT_PAIR,
            (col("n_long") <= col("partner_n_long")).alias("first_is_rarer"),
        )
        .agg(F.max("n_together").alias("n_together"))
    )


def match_pairs_to_long_baskets(
    candidate_pairs: DataFrame, long_baskets: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and long basket containing it, joining on the rarer product first."""
    first = col("product_id")
    second = col("partner_id")
    first_is_rarer = col("first_is_rarer")
    keyed_pairs = candidate_pairs.select(
        *PRODUCT_PAIR,
        when(first_is_rarer, first).otherwise(second).alias("rarer"),
        when(first_is_rarer, second).otherwise(first).alias("other"),
    )
    items = long_baskets.select(*BASKET_KEYS, "product_id")
    probes = join_lookup(
        items.toDF(*BASKET_KEYS, "rarer"), keyed_pairs, "rarer", spread_by=BASKET_KEYS
    )
    return probes.join(
        items.toDF(*BASKET_KEYS, "other"), [*BASKET_KEYS, "other"], "left_semi"
    ).select(*BASKET_KEYS, *PRODUCT_PAIR)


def add_long_basket_counts(
    base_pairs: DataFrame, candidate_pairs: DataFrame, long_baskets: DataFrame
) -> DataFrame:
    """Return ``candidate_pairs`` with their counts over all baskets, plus the ``base_pairs`` not among them."""
    partial_counts = candidate_pairs.select(*PRODUCT_PAIR, "n_together").union(
        match_pairs_to_long_baskets(candidate_pairs, long_baskets).select(
            *PRODUCT_PAIR, lit(1)
        )
    )
    totals = partial_counts.groupBy(PRODUCT_PAIR).agg(
        F.sum("n_together").alias("n_together")
    )
    return (
        base_pairs.unionByName(totals)
        .groupBy(PRODUCT_PAIR)
        .agg(F.max("n_together").alias("n_together"))
    )


def _flag_longest_basket(items: DataFrame) -> DataFrame:
    longest = (
        items.groupBy(*BASKET_KEYS).count().orderBy(desc("count"), *BASKET_KEYS).first()
    )
    return items.withColumn(
        "in_longest", reduce(and_, (col(key) == longest[key] for key in BASKET_KEYS))
    )
