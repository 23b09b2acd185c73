"""Product vector operations: nearest neighbours, basket add-on offers and mean customer vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    size,
    transform,
    when,
)

from basketwise.functions.vectors import is_nonzero
from basketwise.operators.baskets import BASKET_KEYS, basket_lines
from basketwise.operators.cooccurrence import build_basket_itemsets
from basketwise.operators.search import VectorSearch
from basketwise.operators.skew import is_broadcastable, join_lookup
from basketwise.operators.vector_sums import sum_product_vectors
from basketwise.session import matrix_fits_broadcast, run_concurrently
from basketwise.sources.scratch import materialize


def neighbours(vectors: DataFrame, k: int, *, approximate: bool = False) -> DataFrame:
    """Return the ``k`` nearest neighbours by cosine similarity for each row of a two-column table of ids and vectors.

    Self-matches are excluded. The result has the id column, ``rank``, ``neighbour_id`` and ``similarity``.
    """
    id_col, vector_col = vectors.columns
    search = VectorSearch(vectors, cosine=True)
    matches = (search.approximate_top_k if approximate else search.top_k)(
        vectors, vector_col, k, own_id=id_col
    )
    return matches.toDF(id_col, "rank", "neighbour_id", "similarity")


def mean_customer_vectors(sales: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return each customer's mean product vector, weighting all sales lines equally."""
    totals = sum_product_vectors(sales, vectors, "contact_id")
    return totals.withColumn(
        "vector", transform("vector", lambda total: total / col("n_lines"))
    )


def addon_offers(requests: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each request's top ``k`` unscanned products by cosine similarity to the sum of the scanned vectors."""
    baskets = requests.select("request_id", "scanned_products").distinct()
    scanned = materialize(
        baskets.select("request_id", explode("scanned_products").alias("product_id"))
    )
    basket_vectors = sum_product_vectors(scanned, vectors, "request_id").select(
        "request_id", "vector"
    )
    search = VectorSearch(vectors.select("product_id", "vector"), cosine=True)
    matches = search.top_k(
        basket_vectors,
        "vector",
        k,
        exclude=scanned.toDF("request_id", "match_id").distinct(),
    )
    return matches.toDF("request_id", "rank", "product_id", "similarity")


def neighbour_sets(vectors: DataFrame, k: int) -> DataFrame:
    """Materialize the ``k`` nearest neighbours of each product with a nonzero vector, as the array ``nearest``."""
    ranked = neighbours(vectors.select("product_id", "vector"), k)
    grouped = ranked.groupBy("product_id").agg(
        collect_list("neighbour_id").alias("nearest")
    )
    return materialize(
        vectors.filter(is_nonzero("vector"))
        .select("product_id")
        .join(grouped, "product_id", "left")
    )


def neighbour_hit_rates(
    sales: DataFrame, vectors: DataFrame, k: int, precomputed: DataFrame | None = None
) -> DataFrame:
    """Compute the share of each product's multi-product baskets that contain one of its ``k`` nearest neighbours.

    To reuse one search across several sales tables, pass the vectors' ``neighbour_sets`` as ``precomputed``.
    """

    def find_nearest() -> DataFrame:
        return neighbour_sets(vectors, k) if precomputed is None else precomputed

    nearest, baskets = run_concurrently(
        sales.sparkSession,
        [find_nearest, lambda: build_basket_itemsets(basket_lines(sales))],
    )
    outcomes = _short_basket_hits(
        baskets.short.filter(size("products") > 1), nearest, k
    )
    if baskets.long is not None:
        outcomes = outcomes.unionByName(_long_basket_hits(baskets.long, nearest))

    n_baskets = F.sum("n_baskets")
    n_hits = F.sum(when(col("hit"), col("n_baskets")).otherwise(0))
    return outcomes.groupBy("product_id").agg(
        n_baskets.alias("n_baskets"),
        n_hits.alias("n_hits"),
        (n_hits / n_baskets).alias("hit_rate"),
    )


def _short_basket_hits(baskets: DataFrame, nearest: DataFrame, k: int) -> DataFrame:
    """Flag basket items that have a nearest neighbour in the same basket.

    A shuffle join copies the basket for each item, so the neighbour lists are broadcast when they fit.
    """
    spark = baskets.sparkSession
    if not is_broadcastable(nearest):
        n_rows, n_ids = nearest.agg(count("*"), count_distinct("product_id")).first()
        if 0 < n_ids == n_rows and matrix_fits_broadcast(spark, n_rows, k + 1):
            table = nearest.toArrow().sort_by("product_id")
            lookup = spark.sparkContext.broadcast(
                (np.int64(table["product_id"]), table["nearest"].combine_chunks())
            )

            def flag_hits(batches):
                for batch in batches:
                    yield _look_up_hits(batch, *lookup.value)

            return baskets.mapInArrow(
                flag_hits, "product_id bigint, n_baskets bigint, hit boolean"
            )

    items = baskets.withColumn("product_id", explode("products"))
    outcomes = join_lookup(items, nearest, "product_id", spread_by=["products"])
    return outcomes.select(
        "product_id", "n_baskets", arrays_overlap("nearest", "products").alias("hit")
    )


def _look_up_hits(
    baskets: pa.RecordBatch, ids: np.ndarray, nearest: pa.ListArray
) -> pa.RecordBatch:
    """Flag hits for the basket items in ``ids``, which must be sorted ascending and include every id in ``nearest``."""
    products = np.asarray(baskets["products"].flatten())
    row_idx = np.int64(baskets["products"].value_parent_indices())
    id_idx = np.searchsorted(ids, products).clip(max=len(ids) - 1)
    is_known = ids[id_idx] == products
    id_idx = id_idx[is_known]
    row_idx = row_idx[is_known]
    targets = nearest.take(id_idx)
    item_idx = np.asarray(targets.value_parent_indices())
    # Encode each (basket row, id index) pair as a single integer key.
    found = np.isin(
        row_idx[item_idx] * len(ids) + np.searchsorted(ids, targets.flatten()),
        row_idx * len(ids) + id_idx,
    )
    hits = np.bincount(item_idx[found], minlength=len(id_idx)) > 0
    return pa.record_batch(
        {
            "product_id": ids[id_idx],
            "n_baskets": baskets["n_baskets"].take(row_idx),
            "hit": hits,
        }
    )


def _long_basket_hits(items: DataFrame, nearest: DataFrame) -> DataFrame:
    """Flag hits in baskets too large to collect into arrays, by joining on each item's neighbour ids."""
    multi_item_baskets = (
        items.groupBy(*BASKET_KEYS)
        .count()
        .filter(col("count") > 1)
        .select(*BASKET_KEYS)
    )
    eligible_items = join_lookup(
        items, multi_item_baskets, BASKET_KEYS, "left_semi", spread_by=["product_id"]
    )
    eligible_items = join_lookup(
        eligible_items, nearest, "product_id", spread_by=BASKET_KEYS, keys_as_in=items
    )
    purchased = items.select(
        *BASKET_KEYS, col("product_id").alias("neighbour_id"), lit(True).alias("hit")
    )
    neighbour_pairs = eligible_items.withColumn(
        "neighbour_id", explode_outer("nearest")
    )
    flagged_pairs = neighbour_pairs.join(
        purchased, [*BASKET_KEYS, "neighbour_id"], "left"
    )
    outcomes = flagged_pairs.groupBy(*BASKET_KEYS, "product_id").agg(
        F.max("hit").alias("hit")
    )
    return outcomes.select("product_id", lit(1).alias("n_baskets"), "hit")
