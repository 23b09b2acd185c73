"""Reconstruct baskets from sales lines that have no receipt id.

A basket is one customer's purchases in one shop on one calendar day, so multiple visits on the same day are merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    sort_array,
    struct,
    xxhash64,
)

from basketwise.functions.dates import day_of
from basketwise.operators.skew import join_lookup, filter_hot_key_candidates
from basketwise.sources.scratch import materialize

# The customer comes first because sorting is fastest when the leading key has high cardinality.
BASKET_KEYS = ("contact_id", "sale_day", "shop_id")
BASKET_DISPLAY_KEYS = ("sale_day", "shop_id", "contact_id")


def basket_lines(sales: DataFrame) -> DataFrame:
    """Select the basket keys, ``line_id`` and ``product_id`` from sales lines with a non-null date."""
    dated_sales = sales.filter(col("sale_date_date").isNotNull())
    return dated_sales.select(
        day_of().alias("sale_day"), "shop_id", "contact_id", "line_id", "product_id"
    )


def basket_members(lines: DataFrame) -> DataFrame:
    """Deduplicate lines to one row per basket and product."""
    return lines.select(*BASKET_KEYS, "product_id").distinct()


def aggregate_baskets(
    lines: DataFrame, collect_expr: Column, *chunk_keys: str, n_tasks: int = 1
) -> DataFrame:
    """Group lines by basket and any ``chunk_keys``, and aggregate each group with ``collect_expr``.

    Uses ``n_tasks`` shuffle partitions if it is greater than 1; otherwise the session's settings apply.
    """
    # Collecting gains nothing from map-side aggregation, so shuffle the raw rows first. The aggregation then sorts by
    # the keys, and a leading hash keeps that fast even when many baskets share a contact_id, as with a house card.
    keys = [*BASKET_KEYS, *chunk_keys]
    repartitioned = (
        lines.repartition(n_tasks, *keys) if n_tasks > 1 else lines.repartition(*keys)
    )
    return (
        repartitioned.groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(collect_expr)
        .drop("_hash")
    )


def aggregate_basket_lines(
    lines: DataFrame, *chunk_keys: str, n_tasks: int = 1
) -> DataFrame:
    """Collect each basket or basket chunk into a ``lines`` array of ``(line_id, product_id)`` in scan order."""
    sorted_lines = sort_array(collect_list(struct("line_id", "product_id")))
    return aggregate_baskets(
        lines, sorted_lines.alias("lines"), *chunk_keys, n_tasks=n_tasks
    )


def collect_baskets(sales: DataFrame) -> DataFrame:
    """Return one row per basket, with a readable ``order_id`` and its product ids as strings in scan order."""
    return aggregate_basket_lines(basket_lines(sales)).select(
        concat_ws("_", *(col(key).cast("string") for key in BASKET_DISPLAY_KEYS)).alias(
            "order_id"
        ),
        *BASKET_DISPLAY_KEYS,
        col("lines.product_id").cast("array<string>").alias("actual_products"),
    )


def split_by_length(
    lines: DataFrame, max_lines: int, n_lines: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines of baskets small enough to collect into one row, and those of oversized baskets (or ``None``).

    If ``max_lines`` is far above the typical basket size, pass the total ``n_lines`` to count only hot key candidates.
    """
    candidates = (
        lines
        if n_lines is None
        else filter_hot_key_candidates(lines, BASKET_KEYS, max_lines, n_lines)
    )
    basket_sizes = candidates.groupBy(*BASKET_KEYS).count()
    oversized_keys = materialize(
        basket_sizes.filter(col("count") > max_lines).select(*BASKET_KEYS)
    )
    if oversized_keys.isEmpty():
        return lines, None
    return (
        join_lookup(
            lines, oversized_keys, BASKET_KEYS, "left_anti", spread_by=["line_id"]
        ),
        join_lookup(
            lines, oversized_keys, BASKET_KEYS, "left_semi", spread_by=["line_id"]
        ),
    )
