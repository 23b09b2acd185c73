"""Purchase probability of offered products: logistic regression on recommender score, similarity and prior sales."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from basketwise.functions.vectors import dot
from basketwise.models import FactorModel, vector_width
from basketwise.operators.baskets import basket_lines
from basketwise.operators.offers import (
    BASKET_PRODUCT_KEYS,
    distinct_offers,
    offered_products,
)
from basketwise.operators.recommending import score
from basketwise.operators.skew import join_lookup
from basketwise.sources.scratch import materialize

FEATURES = ("score", "similarity", "n_own_lines", "n_chain_lines")
WEIGHT_NAMES = ("intercept", "score", "similarity", "log_own_lines", "log_chain_lines")
# L2 regularisation: each weight except the intercept adds half its square to the loss.
L2_PENALTY = np.diag([0.0, 1.0, 1.0, 1.0, 1.0])
MAX_STEPS = 100
SMALLEST_STEP = 1e-9
LOSS_ROUNDING = 1e-12


def listed_products(
    offer_log: DataFrame, sales: DataFrame, model: FactorModel, vectors: DataFrame
) -> DataFrame:
    """Build one row per offer and distinct offered product, with ``sale_day``, the ``bought`` label and the features.

    ``score`` is the recommender score and ``similarity`` the cosine similarity to the offer's anchor product; both
    default to 0. The two counts are the product's sales lines before the offer date, for the customer and chain-wide.
    """
    anchors = offer_log.select(
        "offer_id", col("product_id").alias("made_for")
    ).distinct()
    offered = materialize(
        offered_products(distinct_offers(offer_log)).join(anchors, "offer_id")
    )
    purchases = materialize(
        basket_lines(sales)
        .groupBy(*BASKET_PRODUCT_KEYS)
        .agg(count("*").alias("n_lines"))
    )
    lookups = [
        purchases.select(*BASKET_PRODUCT_KEYS, lit(True).alias("bought")),
        _compute_similarities(offered, vectors),
        _count_prior_lines(
            offered, purchases, ["contact_id", "product_id"], "n_own_lines"
        ),
        _count_prior_lines(offered, purchases, ["product_id"], "n_chain_lines"),
    ]
    df = score(offered, model, "left", spread_by=["offer_id"]).withColumnRenamed(
        "prediction", "score"
    )
    for lookup in lookups:
        df = join_lookup(
            df,
            lookup,
            lookup.columns[:-1],
            "left",
            spread_by=["offer_id"],
            keys_as_in=offered,
        )
    features = (zeroifnull(name).alias(name) for name in FEATURES)
    return df.select(
        "offer_id",
        "product_id",
        "sale_day",
        col("bought").isNotNull().alias("bought"),
        *features,
    )


def fit_acceptance_model(df: DataFrame) -> list[float] | None:
    """Fit the weights by Newton's method, with one aggregation per step. Return ``None`` unless both classes occur."""
    if df.select("bought").distinct().count() < 2:
        return None
    weights = np.zeros(len(WEIGHT_NAMES))
    step = np.zeros(len(WEIGHT_NAMES))
    best_loss = np.inf
    for _ in range(MAX_STEPS):
        loss, gradient, hessian = _loss_and_derivatives(df, weights + step)
        if loss > best_loss * (1 + LOSS_ROUNDING):
            step /= 2
        else:
            weights = weights + step
            best_loss = loss
            step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < SMALLEST_STEP:
            return (weights + step).tolist()
    raise ArithmeticError(f"the acceptance model did not settle in {MAX_STEPS} steps")


def acceptance_probability(weights: Sequence[float] | None) -> Column:
    """Return the predicted probability that an offered product is bought, or null if there is no model."""
    return (
        lit(None).cast("double")
        if weights is None
        else 1 / (1 + exp(-_log_odds(weights)))
    )


def log_loss(weights: Sequence[float] | None) -> Column:
    """Return the negative log-likelihood (natural log) of the observed label, or null if there is no model."""
    if weights is None:
        return lit(None).cast("double")
    negative_margin = _log_odds(weights) * when(col("bought"), -1).otherwise(1)
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))


def _feature_columns() -> list[Column]:
    return [
        lit(1.0),
        col("score"),
        col("similarity"),
        log1p("n_own_lines"),
        log1p("n_chain_lines"),
    ]


def _log_odds(weights: Sequence[float]) -> Column:
    return reduce(
        add,
        (
            feature * float(weight)
            for feature, weight in zip(_feature_columns(), weights, strict=True)
        ),
    )


def _loss_and_derivatives(
    df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    prob = col("chance")
    features = _feature_columns()
    gradient_aggs = (
        F.sum((prob - col("bought").cast("int")) * feature) for feature in features
    )
    hessian_aggs = (
        F.sum(prob * (1 - prob) * x_i * x_j)
        for x_i, x_j in combinations_with_replacement(features, 2)
    )
    totals = (
        df.withColumn("chance", acceptance_probability(weights))
        .agg(F.sum(log_loss(weights)), *gradient_aggs, *hessian_aggs)
        .first()
    )
    (loss,), gradient, upper_values = np.split(np.array(totals), [1, 1 + len(weights)])
    hessian = np.empty_like(L2_PENALTY)
    upper_indices = np.triu_indices(len(weights))
    hessian[upper_indices] = hessian.T[upper_indices] = upper_values
    return (
        loss + weights @ L2_PENALTY @ weights / 2,
        gradient + L2_PENALTY @ weights,
        hessian + L2_PENALTY,
    )


def _compute_similarities(offered: DataFrame, vectors: DataFrame) -> DataFrame:
    pairs = offered.select("made_for", "product_id").dropna().distinct()
    width = vector_width(vectors, "vector")
    for key, other_key in (("made_for", "product_id"), ("product_id", "made_for")):
        vectors_with_norms = vectors.select(
            "product_id", "vector", sqrt(dot("vector", "vector", width))
        )
        lookup = vectors_with_norms.toDF(key, f"{key}_vector", f"{key}_length")
        pairs = join_lookup(
            pairs, lookup, key, spread_by=[other_key], keys_as_in=offered
        )
    norm_product = col("made_for_length") * col("product_id_length")
    cosine = try_divide(
        dot("made_for_vector", "product_id_vector", width), norm_product
    )
    return materialize(
        pairs.select("made_for", "product_id", cosine.alias("similarity"))
    )


def _count_prior_lines(
    offered: DataFrame, purchases: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Count each key's sales lines before each day it was offered. A key has at most one row per calendar day."""
    offer_markers = offered.select(*keys, "sale_day", lit(0).alias("n_lines"))
    grouped = offer_markers.union(purchases.select(offer_markers.columns)).groupBy(
        *keys, "sale_day"
    )
    daily_counts = grouped.agg(
        F.sum("n_lines").alias("n_lines"), (F.min("n_lines") == 0).alias("listed")
    )
    prior_count = F.sum("n_lines").over(
        Window.partitionBy(*keys).orderBy("sale_day")
    ) - col("n_lines")
    return (
        daily_counts.withColumn(output_col, prior_count)
        .filter("listed")
        .select(*keys, "sale_day", output_col)
    )
