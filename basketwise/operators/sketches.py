"""Low-cost approximate statistics from mergeable sketches, used to size a training run in advance."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from basketwise.functions.dates import week_start
from basketwise.operators.baskets import BASKET_KEYS, basket_lines
from basketwise.operators.interactions import INTERACTION_KEYS
from basketwise.operators.skew import coalesce_for_sketching, approx_top_k
from basketwise.operators.splits import TRAINING_WEEKS

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14
# Maximum rank error of a quantile, as a fraction of the number of values.
QUANTILE_ERROR = 1 / 4000
PERCENTILES = (1, 25, 50, 75, 90, 99)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, in a single scan."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            hll_sketch_estimate(_distinct_sketch(name)).alias("n_distinct"),
        )
        for name in df.columns
    )
    return (
        coalesce_for_sketching(df)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def rolling_matrix_size(sales: DataFrame, weeks: int = TRAINING_WEEKS) -> DataFrame:
    """Estimate the interaction matrix size over the trailing ``weeks`` calendar weeks, for each week with sales.

    Sales lines are aggregated once into weekly sketches; only the sketches are replicated across overlapping windows.
    """
    measures = {
        "n_users": ["contact_id"],
        "n_items": ["product_id"],
        "n_pairs": INTERACTION_KEYS,
    }
    weekly_sketches = (
        coalesce_for_sketching(sales)
        .filter(col("sale_date_date").isNotNull())
        .groupBy(week_start().alias("week"))
        .agg(
            count("*").alias("n_lines"),
            *(_distinct_sketch(*keys).alias(name) for name, keys in measures.items()),
        )
    )
    windows = (
        weekly_sketches.withColumn("age", explode(sequence(lit(0), lit(weeks - 1))))
        .groupBy(date_add("week", 7 * col("age")).alias("week_start"))
        .agg(
            F.min("age").alias("age"),
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in measures
            ),
        )
    )
    return windows.filter(col("age") == 0).drop("age")


def sales_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of quantity and of line counts per basket, customer and product."""
    measures = {
        "quantity": coalesce_for_sketching(sales).select("quantity"),
        "basket_lines": basket_lines(sales)
        .groupBy(*BASKET_KEYS)
        .count()
        .select("count"),
        "customer_lines": sales.groupBy("contact_id").count().select("count"),
        "product_lines": sales.groupBy("product_id").count().select("count"),
    }

    def compute_quantiles(measure: str, df: DataFrame) -> DataFrame:
        quantiles = percentile_approx(
            df[0].cast("double"),
            [p / 100 for p in percentiles],
            ceil(1 / QUANTILE_ERROR),
        )
        return (
            df.agg(count(df[0]).alias("n_values"), quantiles.alias("found"))
            .select(
                "*", posexplode(lit(list(percentiles))).alias("index", "percentile")
            )
            .select(
                lit(measure).alias("measure"),
                "percentile",
                "n_values",
                get("found", "index").alias("value"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (compute_quantiles(measure, df) for measure, df in measures.items()),
    )


def find_heavy_hitters(sales: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find customers and products with at least 1 / ``inverse_support`` of all lines, in one scan with no id shuffle.

    The sketch never undercounts, so there are no false negatives; ids just below the threshold may be included.
    """
    id_cols = {"customer": "contact_id", "product": "product_id"}
    sketches = (
        approx_top_k(id_col, 2 * inverse_support).alias(kind)
        for kind, id_col in id_cols.items()
    )
    return (
        coalesce_for_sketching(sales)
        .agg(count("*").alias("total"), *sketches)
        .unpivot("total", list(id_cols), "kind", "frequent")
        .select("total", "kind", inline("frequent").alias("id", "n_lines"))
        .filter(col("n_lines") * inverse_support >= col("total"))
        .drop("total")
    )


def _distinct_sketch(first_col: str, *other_cols: str) -> Column:
    return hll_sketch_agg(
        when(col(first_col).isNotNull(), xxhash64(first_col, *other_cols)),
        REGISTER_BITS,
    )
