"""Exact profiling statistics for the sales data and the recommender's interaction matrix."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from basketwise.functions.dates import week_start
from basketwise.functions.text import percent_empty, with_thousands_marks
from basketwise.operators.exports import MISSING
from basketwise.operators.interactions import INTERACTION_KEYS
from basketwise.operators.ordering import first_rows
from basketwise.operators.skew import join_lookup
from basketwise.session import task_count

SUMMARIES = {
    "mean_value": avg,
    "stddev_value": stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}
LEAST_TASK_LINES = 50_000
MOST_TASK_LINES = 1_000_000


def profile_columns(
    df: DataFrame, summarize: Sequence[str] = ("quantity",)
) -> DataFrame:
    """Return one row per column with its data type and counts of rows, nulls, -1 sentinels and distinct values.

    The ``summarize`` columns also get their mean, sample standard deviation, minimum and maximum.
    """

    def build_column_stats(position: int, field: StructField) -> Column:
        column = df[field.name]
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(field.dataType.simpleString().removesuffix("_ntz")).alias("data_type"),
            count("*").alias("n_rows"),
            count_if(column.isNull()).alias("n_nulls"),
            count_if(_is_missing(column, field)).alias("n_sentinels"),
            *(
                (agg_fn(column) if field.name in summarize else lit(None))
                .cast("double")
                .alias(name)
                for name, agg_fn in SUMMARIES.items()
            ),
        )

    column_stats = array(
        *(
            build_column_stats(position, field)
            for position, field in enumerate(df.schema, 1)
        )
    )
    profile = df.agg(column_stats.alias("columns")).select(inline("columns"))
    return profile.join(_distinct_counts(df), "position", "left").select(
        *(name for name in profile.columns if name not in SUMMARIES),
        zeroifnull("n_distinct").alias("n_distinct"),
        *SUMMARIES,
    )


def matrix_stats(sales: DataFrame, scopes: dict[str, Column]) -> DataFrame:
    """Compute the size and sparsity of the customer-product matrix for each named filter in ``scopes``."""
    lines = sales.select(
        *INTERACTION_KEYS,
        *(condition.cast("int").alias(scope) for scope, condition in scopes.items()),
    )
    pairs = lines.groupBy(*INTERACTION_KEYS).agg(
        *(F.sum(scope).alias(scope) for scope in scopes)
    )

    def aggregate_by_scope(key: str, df: DataFrame, **agg_exprs: Column) -> DataFrame:
        in_scope = df.unpivot(key, list(scopes), "scope", "n_lines").filter(
            col("n_lines") > 0
        )
        key_counts = in_scope.groupBy(key, "scope").agg(
            F.sum("n_lines").alias("n_lines"), count("*").alias("n_rows")
        )
        return key_counts.groupBy("scope").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )

    users = aggregate_by_scope(
        "contact_id",
        pairs,
        n_rows=F.sum("n_lines"),
        n_users=count("*"),
        n_pairs=F.sum("n_rows"),
    )
    items = aggregate_by_scope("product_id", lines, n_items=count("*"))
    scope_names = sales.sparkSession.range(1).select(
        explode(lit(list(scopes))).alias("scope")
    )
    sizes = (
        scope_names.join(users, "scope", "left").join(items, "scope", "left").fillna(0)
    )

    def compute_sparsity(count_col: str) -> Column:
        return 100 * (
            1 - try_divide(count_col, col("n_users").cast("double") * col("n_items"))
        )

    return sizes.select("scope", "n_rows", "n_users", "n_items", "n_pairs").withColumns(
        {
            "sparsity": compute_sparsity("n_rows"),
            "pair_sparsity": compute_sparsity("n_pairs"),
            "rows_text": with_thousands_marks("n_rows"),
            "sparsity_text": percent_empty(compute_sparsity("n_rows")),
        }
    )


def matrix_report(stats: DataFrame) -> DataFrame:
    """Unpivot ``matrix_stats`` into formatted ``scope, statistic, value`` rows."""
    # Report labels, in display order.
    report_cols = {
        "total number of rows": col("rows_text"),
        "number of users": with_thousands_marks("n_users"),
        "number of items": with_thousands_marks("n_items"),
        "sparsity": col("sparsity_text"),
    }
    formatted = stats.select(
        "scope", *(column.alias(label) for label, column in report_cols.items())
    )
    return formatted.unpivot("scope", list(report_cols), "statistic", "value")


def earliest_lines(sales: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` earliest dated lines with their ``position``, breaking ties by lowest ``line_id``."""
    dated = sales.filter(col("sale_date_date").isNotNull())
    exploded = first_rows(dated, ["sale_date_date", "line_id"], n).select(
        posexplode("rows").alias("index", "line")
    )
    return exploded.select(
        (col("index") + 1).alias("position"),
        *(f"line.{name}" for name in sales.columns),
    )


def weekly_coverage(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Measure how well the factor tables, product vectors and catalogue cover each week's sales."""
    tables = {"has_factors": products, "has_vector": vectors, "catalogued": catalog}
    flagged_dfs = (
        df.select("product_id", lit(True).alias(flag)) for flag, df in tables.items()
    )
    product_flags = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), flagged_dfs
    )
    product_flags = product_flags.groupBy("product_id").agg(
        *(F.max(flag).alias(flag) for flag in tables)
    )

    dated = sales.filter(col("sale_date_date").isNotNull()).select(
        "line_id", *INTERACTION_KEYS, week_start().alias("week_start")
    )
    # After the join on product, nearly every row in a task is its own group, so task memory grows with row count.
    n_tasks = task_count(
        sales.sparkSession,
        sales.count(),
        least_rows=LEAST_TASK_LINES,
        most_rows=MOST_TASK_LINES,
    )
    customer_weeks = (
        join_lookup(
            dated,
            product_flags,
            "product_id",
            "left",
            spread_by=["line_id"],
            n_partitions=n_tasks,
        )
        .groupBy("week_start", "contact_id")
        .agg(count("*").alias("n_lines"), *(count(flag).alias(flag) for flag in tables))
        .join(
            customers.select("contact_id", lit(True).alias("modelled")),
            "contact_id",
            "left",
        )
    )
    weekly_counts = customer_weeks.groupBy("week_start").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(when(col("modelled"), col("has_factors")).otherwise(0)).alias(
            "n_scorable"
        ),
        F.sum("has_vector").alias("n_with_vector"),
        F.sum("catalogued").alias("n_catalogued"),
        count("*").alias("n_customers"),
        count_if(col("modelled").isNull()).alias("n_cold_customers"),
    )
    cold_start = dated.select("week_start", "product_id").distinct()
    cold_start = cold_start.join(
        products.select("product_id", lit(True).alias("modelled")), "product_id", "left"
    )
    cold_start = cold_start.groupBy("week_start").agg(
        count_if(col("modelled").isNull()).alias("n_cold_products")
    )
    return weekly_counts.join(cold_start, "week_start")


def _is_missing(column: Column, field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return column == MISSING
    return (
        column == str(MISSING) if isinstance(field.dataType, StringType) else lit(False)
    )


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Count distinct values per column position.

    Columns of the same type are unpivoted into one column, so shuffled rows stay narrow even for wide tables.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))

    def build_value_struct(position: int, field: StructField) -> Column:
        column = df[field.name]
        value_cols = (
            column if data_type == field.dataType else lit(None).cast(data_type)
            for data_type in data_types
        )
        position_col = when(column.isNotNull(), position).alias("position")
        return struct(
            position_col,
            *(value_col.alias(f"slot_{i}") for i, value_col in enumerate(value_cols)),
        )

    unpivoted = df.select(
        inline(
            array(
                *(
                    build_value_struct(position, field)
                    for position, field in enumerate(df.schema, 1)
                )
            )
        )
    )
    return unpivoted.distinct().groupBy("position").agg(count("*").alias("n_distinct"))
