"""Conversion and ranking metrics for the offers shown to cashiers.

Offers are joined to baskets on customer, shop and day. A null id matches no basket.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
    zeroifnull,
)

from basketwise.functions.dates import day_of, week_start
from basketwise.functions.lists import or_empty
from basketwise.functions.ranking import average_precision, ndcg_at, precision_at
from basketwise.operators.baskets import BASKET_KEYS, basket_lines, basket_members
from basketwise.operators.catalog import with_names
from basketwise.operators.skew import join_lookup
from basketwise.operators.splits import lines_between
from basketwise.sources.scratch import materialize

BASKET_PRODUCT_KEYS = (*BASKET_KEYS, "product_id")


def distinct_offers(offer_log: DataFrame) -> DataFrame:
    """Return deduplicated offers with their basket key, ``kind`` and recommendations (an empty array if null)."""
    return offer_log.select(
        "offer_id",
        day_of("offered_at").alias("sale_day"),
        "shop_id",
        "contact_id",
        when(col("product_id").isNull(), "customer").otherwise("product").alias("kind"),
        or_empty("recommendations"),
    ).distinct()


def offered_products(offers: DataFrame) -> DataFrame:
    """Explode offers to one row per distinct recommended product, with the product's first ``position``."""
    exploded = offers.withColumn(
        "product_id", explode(array_distinct("recommendations"))
    )
    exploded = exploded.withColumn(
        "position", array_position("recommendations", col("product_id")).cast("int")
    )
    return exploded.filter(col("product_id").isNotNull()).drop("recommendations")


def match_lines(offered: DataFrame, lines: DataFrame) -> DataFrame:
    """Join offered products to basket lines, returning one row per offer and matching line."""
    matches = join_lookup(lines, offered, BASKET_PRODUCT_KEYS, spread_by=["line_id"])
    return matches.select("offer_id", "line_id", "kind", "product_id", "position")


def weekly_ranking_metrics(offer_log: DataFrame, sales: DataFrame, k: int) -> DataFrame:
    """Compute mean precision, NDCG and average precision of offers against their baskets, by week and kind."""
    offers = distinct_offers(offer_log)
    basket_items = materialize(_offered_basket_members(sales, offer_log))
    exploded = offers.select(
        "offer_id",
        *BASKET_KEYS,
        posexplode("recommendations").alias("index", "product_id"),
    )
    hits = (
        join_lookup(exploded, basket_items, BASKET_PRODUCT_KEYS, spread_by=["offer_id"])
        .groupBy("offer_id", *BASKET_KEYS)
        .agg(sort_array(collect_list(col("index") + 1)).alias("hit_ranks"))
    )
    basket_sizes = basket_items.groupBy(*BASKET_KEYS).agg(
        count("*").alias("n_relevant")
    )
    hit_ranks = col("hit_ranks")
    n_relevant = col("n_relevant")
    metrics = {
        f"precision_at_{k}": precision_at(hit_ranks, k),
        f"ndcg_at_{k}": ndcg_at(hit_ranks, n_relevant, k),
        "mean_average_precision": average_precision(hit_ranks, n_relevant),
    }
    scored = join_lookup(
        hits, basket_sizes, BASKET_KEYS, spread_by=["offer_id"], keys_as_in=offers
    )
    return (
        offers.join(
            scored.withColumns(metrics).select("offer_id", *metrics), "offer_id", "left"
        )
        .groupBy(week_start("sale_day").alias("week_start"), "kind")
        .agg(
            count("*").alias("n_offers"),
            *(avg(zeroifnull(name)).alias(name) for name in metrics),
        )
    )


def conversion_by_product(
    offer_log: DataFrame, sales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute each offered product's conversion rate: the fraction of its offers whose basket contains it."""
    lines = basket_lines(lines_between(sales, *offer_period(offer_log)))
    purchases = basket_members(lines).withColumn("bought", lit(True))
    impressions = join_lookup(
        offered_products(distinct_offers(offer_log)),
        purchases,
        BASKET_PRODUCT_KEYS,
        "left",
        spread_by=["offer_id"],
    )
    counts = impressions.groupBy("product_id").agg(
        count("*").alias("n_shown"), count("bought").alias("n_bought")
    )
    conversion = (col("n_bought") / col("n_shown")).alias("conversion")
    return with_names(counts, catalog).select(
        "product_id", "name", "n_shown", "n_bought", conversion
    )


def baskets_with_offers(sales: DataFrame, offer_log: DataFrame) -> DataFrame:
    """Return ``n_lines``, ``n_products``, ``n_offers``, ``n_shown`` (non-empty offers) and ``taken`` per basket.

    Lines and offers are unioned and aggregated rather than joined, avoiding fan-out when a basket has many of both.
    """
    offers, one = distinct_offers(offer_log), lit(1)
    is_shown = (size(array_compact("recommendations")) > 0).cast("int")
    events = (
        basket_lines(sales)
        .select(*BASKET_PRODUCT_KEYS, one.alias("n_lines"))
        .unionByName(
            offered_products(offers).select(
                *BASKET_PRODUCT_KEYS, one.alias("n_listed")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            offers.select(
                *BASKET_KEYS, one.alias("n_offers"), is_shown.alias("n_shown")
            ),
            allowMissingColumns=True,
        )
    )
    count_cols = ("n_lines", "n_offers", "n_shown")
    products = events.groupBy(*BASKET_PRODUCT_KEYS).agg(
        *(F.sum(name).alias(name) for name in (*count_cols, "n_listed"))
    )
    is_bought = col("n_lines").isNotNull()
    baskets = products.groupBy(*BASKET_KEYS).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
        count_if(is_bought).alias("n_products"),
        bool_or(is_bought & col("n_listed").isNotNull()).alias("taken"),
    )
    return baskets.filter(col("n_products") > 0)


def basket_sizes_by_outcome(sales: DataFrame, offer_log: DataFrame) -> DataFrame:
    """Compute the basket count and mean basket size by week and offer outcome: 'taken', 'declined' or 'none'."""
    outcome = (
        when(col("taken"), "taken")
        .when(col("n_offers") > 0, "declined")
        .otherwise("none")
    )
    return (
        baskets_with_offers(sales, offer_log)
        .groupBy(week_start("sale_day").alias("week_start"), outcome.alias("outcome"))
        .agg(
            count("*").alias("n_baskets"),
            avg("n_lines").alias("mean_lines"),
            avg("n_products").alias("mean_products"),
        )
    )


def offer_period(offer_log: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last dates in the offer log. Sales outside this range need not be read."""
    return tuple(
        offer_log.agg(F.min(day_of("offered_at")), F.max(day_of("offered_at"))).first()
    )


def _offered_basket_members(sales: DataFrame, offer_log: DataFrame) -> DataFrame:
    """Return the products in each basket that received an offer."""
    lines = basket_lines(lines_between(sales, *offer_period(offer_log)))
    keys = (
        offer_log.withColumn("sale_day", day_of("offered_at"))
        .select(*BASKET_KEYS)
        .distinct()
    )
    return basket_members(
        join_lookup(lines, keys, BASKET_KEYS, "left_semi", spread_by=["line_id"])
    )
