"""Factor model inference: scoring customer-product pairs and generating top-k recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnotnull, sort_array, struct, when

from basketwise.functions.vectors import dot
from basketwise.models import FactorModel
from basketwise.operators.search import VectorSearch
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize


def with_features(
    df: DataFrame,
    model: FactorModel,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``customer_features`` and ``product_features`` by joining on ``contact_id`` and ``product_id``.

    ``carry`` lists additional columns of ``model.customers`` to include in the same join.
    """
    customers = model.customers.select(
        "contact_id", col("features").alias("customer_features"), *carry
    )
    products = model.products.select(
        "product_id", col("features").alias("product_features")
    )
    # Both joins detect hot keys on the input, so skew detection for the second join doesn't execute the first.
    joined = join_lookup(df, customers, "contact_id", how, spread_by=spread_by)
    return join_lookup(
        joined, products, "product_id", how, spread_by=spread_by, keys_as_in=df
    )


def score(
    df: DataFrame,
    model: FactorModel,
    how: str = "inner",
    *,
    spread_by: Sequence[str] = ("line_id",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``prediction``. Rows with an unknown customer or product are dropped, or get null if ``how`` is 'left'."""
    prediction = when(
        isnotnull("product_features"),
        dot("customer_features", "product_features", model.rank),
    )
    joined = with_features(df, model, how, spread_by=spread_by, carry=carry)
    return joined.select(*df.columns, *carry, prediction.alias("prediction"))


def product_search(model: FactorModel) -> VectorSearch:
    """Build a dot-product vector search over the model's product factors."""
    return VectorSearch(model.products.select("product_id", "features"), cosine=False)


def recommend(
    model: FactorModel,
    k: int,
    customers: DataFrame | None = None,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Return the top ``k`` products as ``contact_id, rank, product_id, score`` for ``customers`` (default: all)."""
    queries = model.customers.select("contact_id", "features")
    if customers is not None:
        queries = queries.join(
            customers.select("contact_id").distinct(), "contact_id", "left_semi"
        )
    search = product_search(model)
    matches = (search.approximate_top_k if approximate else search.top_k)(
        queries, "features", k
    )
    return matches.withColumnRenamed("match_id", "product_id")


def recommend_unbought(model: FactorModel, sales: DataFrame, k: int) -> DataFrame:
    """Return each customer's top ``k`` products, excluding those they have already purchased."""
    purchases = materialize(
        sales.select("contact_id", col("product_id").alias("match_id")).distinct()
    )
    matches = product_search(model).top_k(
        model.customers.select("contact_id", "features"),
        "features",
        k,
        exclude=purchases,
    )
    return matches.withColumnRenamed("match_id", "product_id")


def as_lists(
    ranked: DataFrame, keys: Sequence[str], output_col: str = "recommendations"
) -> DataFrame:
    """Aggregate ranked rows into one array of product ids per key, ordered by rank."""
    ordered = sort_array(collect_list(struct("rank", "product_id")))
    return ranked.groupBy(*keys).agg(ordered["product_id"].alias(output_col))
