"""Batch serving of recommendations for point-of-sale requests.

Customers and products are deduplicated across requests before searching. Null or unknown ids never fail a batch.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from basketwise.functions.lists import or_empty
from basketwise.models import FactorModel
from basketwise.operators.catalog import with_names
from basketwise.operators.interactions import best_sellers
from basketwise.operators.ordering import top_per_group
from basketwise.operators.recommending import as_lists, product_search
from basketwise.operators.search import VectorSearch
from basketwise.operators.skew import join_lookup
from basketwise.session import run_concurrently
from basketwise.sources.scratch import materialize

# Cashiers are shown three offers; requests without ``n_recs`` default to five.
CHECKOUT_OFFERS = 3
DEFAULT_LIST_LENGTH = 5


class OfferSource:
    """Ranks products for the subjects (customers or products) in the requests' ``key`` column."""

    def __init__(self, key: str, subjects: DataFrame, search: VectorSearch):
        self.key, self.search = key, search
        self.subjects = subjects.toDF("subject_id", "vector")

    @classmethod
    def for_customers(cls, model: FactorModel) -> "OfferSource":
        return cls(
            "contact_id",
            model.customers.select("contact_id", "features"),
            product_search(model),
        )

    @classmethod
    def for_products(cls, vectors: DataFrame) -> "OfferSource":
        vectors = vectors.select("product_id", "vector")
        return cls("product_id", vectors, VectorSearch(vectors, cosine=True))

    @classmethod
    def for_both(cls, model: FactorModel, vectors: DataFrame) -> list["OfferSource"]:
        factories = [
            partial(cls.for_customers, model),
            partial(cls.for_products, vectors),
        ]
        return run_concurrently(vectors.sparkSession, factories)

    @property
    def kind(self) -> str:
        return "customer" if self.key == "contact_id" else "product"

    def offers(self, k: int, requests: DataFrame | None = None) -> DataFrame:
        """Return ``kind, subject_id, rank, product_id, score`` for the subjects in ``requests`` (default: all)."""
        subjects = self.subjects
        if requests is not None:
            subjects = subjects.join(
                requests.select(col(self.key).alias("subject_id")).distinct(),
                "subject_id",
            )
        return self._rank(subjects, k).select(lit(self.kind).alias("kind"), "*")

    def offers_as_asked(self, queries: DataFrame) -> DataFrame:
        """Return ``subject_id, length, rank, product_id, score`` for each subject and length in ``queries``."""
        return self._rank(
            queries.select("subject_id", "length")
            .distinct()
            .join(self.subjects, "subject_id"),
            "length",
        )

    def asks(self, requests: DataFrame) -> DataFrame:
        """Return distinct ``request_id, subject_id, length`` rows for requests with a non-null subject."""
        k = coalesce("n_recs", lit(DEFAULT_LIST_LENGTH))
        valid_requests = requests.filter(col(self.key).isNotNull())
        return valid_requests.select(
            "request_id", col(self.key).alias("subject_id"), k.alias("length")
        ).distinct()

    def _rank(self, subjects: DataFrame, k: int | str) -> DataFrame:
        own_id = "subject_id" if self.kind == "product" else None
        return self.search.top_k(
            subjects, "vector", k, own_id=own_id
        ).withColumnRenamed("match_id", "product_id")


def customer_recommendations(requests: DataFrame, model: FactorModel) -> DataFrame:
    """Return the top ``n_recs`` product ids for each request with a customer; unknown customers get an empty list."""
    source = OfferSource.for_customers(model)
    queries = source.asks(requests)
    keys = ["subject_id", "length"]
    joined = join_lookup(
        queries,
        as_lists(source.offers_as_asked(queries), keys),
        keys,
        "left",
        spread_by=["request_id"],
    )
    return joined.select(
        "request_id", col("subject_id").alias("contact_id"), or_empty("recommendations")
    )


def named_neighbours(
    requests: DataFrame, vectors: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the ``n_recs`` nearest neighbours of each requested product, dropping any missing from the catalogue."""
    source = OfferSource.for_products(vectors)
    queries = source.asks(requests)
    offers = with_names(
        source.offers_as_asked(queries), catalog, how="inner", spread_by=["subject_id"]
    )
    offers = with_names(offers, catalog, product="subject_id", name="requested_name")
    joined = join_lookup(
        queries, offers, ["subject_id", "length"], spread_by=["request_id"]
    )
    return joined.select(
        "request_id",
        "rank",
        "product_id",
        "name",
        col("score").alias("similarity"),
        "requested_name",
    )


def named_offers(
    model: FactorModel,
    vectors: DataFrame,
    catalog: DataFrame,
    k: int,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Return offers with product names for the models' customers and products, optionally limited to ``requests``."""
    searches = (
        partial(source.offers, k, requests)
        for source in OfferSource.for_both(model, vectors)
    )
    customer_offers, product_offers = run_concurrently(vectors.sparkSession, searches)
    offers = with_names(
        customer_offers.union(product_offers), catalog, spread_by=["subject_id"]
    )
    return offers.select("kind", "subject_id", "rank", "product_id", "name", "score")


def checkout_offers(
    requests: DataFrame,
    model: FactorModel,
    vectors: DataFrame,
    catalog: DataFrame,
    k: int = CHECKOUT_OFFERS,
) -> DataFrame:
    """Return separately ranked customer and product offers for each request, with product names."""
    subjects = requests.select(
        "request_id",
        col("contact_id").alias("customer"),
        col("product_id").alias("product"),
    )
    queries = subjects.distinct().unpivot(
        "request_id", ["customer", "product"], "kind", "subject_id"
    )
    offers = named_offers(model, vectors, catalog, k, requests)
    joined = join_lookup(
        queries, offers, ["kind", "subject_id"], spread_by=["request_id"]
    )
    return joined.select("request_id", "kind", "rank", "product_id", "name", "score")


def checkout_lists(
    requests: DataFrame, sources: list[OfferSource], k: int = CHECKOUT_OFFERS
) -> DataFrame:
    """Return one row per input row, with an id array per source: ``customer_offers``, ``product_offers``."""
    joined = requests
    offer_cols = [f"{source.kind}_offers" for source in sources]
    for source, offer_col in zip(sources, offer_cols, strict=True):
        offer_lists = as_lists(source.offers(k, requests), ["subject_id"]).toDF(
            source.key, offer_col
        )
        joined = join_lookup(
            joined,
            offer_lists,
            source.key,
            "left",
            spread_by=["request_id"],
            keys_as_in=requests,
        )
    return joined.select("request_id", *map(or_empty, offer_cols))


def best_seller_offers(
    requests: DataFrame,
    known_customers: DataFrame,
    sales: DataFrame,
    k: int = CHECKOUT_OFFERS,
) -> DataFrame:
    """Return the shop's best sellers for cold-start requests, or the chain's if the shop has no sales."""
    queries = requests.select("request_id", "shop_id", "contact_id").distinct()
    cold = join_lookup(
        queries,
        known_customers.select("contact_id"),
        "contact_id",
        "left_anti",
        spread_by=["request_id"],
    )

    counts = materialize(
        sales.groupBy("shop_id", "product_id").agg(count("*").alias("n_lines"))
    )
    sorted_offers = sort_array(
        collect_list(struct(-col("n_lines"), "product_id", "n_lines"))
    )
    shop_best_sellers = top_per_group(
        counts, ["shop_id"], [desc("n_lines"), "product_id"], k
    )
    shop_lists = shop_best_sellers.groupBy("shop_id").agg(
        sorted_offers.alias("shop_list")
    )
    chain_list = best_sellers(counts, k).agg(sorted_offers).scalar()

    joined = join_lookup(
        cold,
        shop_lists,
        "shop_id",
        "left",
        spread_by=["request_id"],
        keys_as_in=requests,
    ).select(
        "request_id",
        when(col("shop_list").isNull(), "chain").otherwise("shop").alias("scope"),
        coalesce("shop_list", chain_list).alias("offers"),
    )
    offers = joined.select(
        "request_id", "scope", posexplode("offers").alias("index", "offer")
    )
    return offers.select(
        "request_id",
        (col("index") + 1).alias("rank"),
        "offer.product_id",
        "offer.n_lines",
        "scope",
    )
