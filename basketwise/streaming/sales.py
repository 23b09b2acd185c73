"""Streaming sales aggregates: baskets, the customer-product matrix, daily data profiles and weekly model error."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lit,
    max_by,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from basketwise.functions.dates import day_of, week_start
from basketwise.models import FactorModel
from basketwise.operators.baskets import (
    BASKET_DISPLAY_KEYS,
    basket_lines,
    aggregate_baskets,
    aggregate_basket_lines,
)
from basketwise.operators.exports import MISSING
from basketwise.operators.interactions import (
    INTERACTION_KEYS,
    rated_lines,
    to_interactions,
)
from basketwise.operators.recommending import score
from basketwise.session import run_concurrently
from basketwise.sources.merged_table import MergeOnReadTable
from basketwise.sources.saved_models import load_factor_model
from basketwise.sources.scratch import materialize
from basketwise.sources.sorted_lookup import SortedLookup
from basketwise.streaming.running import (
    CATCH_UP,
    StreamSettings,
    read_stream,
    run_stream,
)


def stream_baskets(
    spark: SparkSession, *, sales: str, target: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Incrementally update the basket table, merging lines into their baskets regardless of how late they arrive.

    sales: input directory of sales files
    target: path to the basket table
    """
    table = _basket_table(spark, target)
    lines_df = basket_lines(read_stream(spark, sales, "receipt_lines", settings))
    run_stream(
        lines_df,
        lambda df, batch_id: table.add(aggregate_basket_lines(df), batch_id),
        target,
        settings,
    )
    return read_baskets(spark, target)


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read the current baskets from a table maintained by ``stream_baskets``."""
    baskets_df = _basket_table(spark, path).read()
    return baskets_df.select(
        *BASKET_DISPLAY_KEYS,
        col("lines.product_id").alias("product_ids"),
        size("lines").cast("bigint").alias("n_lines"),
        array_max("lines.line_id").alias("last_line_id"),
    )


def stream_matrix(
    spark: SparkSession, *, sales: str, target: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Incrementally update the line count and the first and last sale dates for each customer-product pair.

    sales: input directory of sales files
    target: path to the matrix table
    """
    table = _matrix_table(spark, target)
    ratings_df = to_interactions(
        rated_lines(read_stream(spark, sales, "receipt_lines", settings))
    )
    entries_df = ratings_df.select(
        "user_id",
        "item_id",
        lit(1).alias("n_lines"),
        day_of().alias("first_day"),
        day_of().alias("last_day"),
    )
    run_stream(
        entries_df,
        lambda df, batch_id: table.add(_merge_matrix_entries(df), batch_id),
        target,
        settings,
    )
    return table.read()


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read the current customer-product pairs from a table maintained by ``stream_matrix``."""
    return _matrix_table(spark, path).read()


def stream_daily_profile(
    spark: SparkSession, *, sales: str, target: str, settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Track daily line counts, null quantities, missing brands and quantity statistics.

    sales: input directory of sales files
    target: path to the profile table
    """
    # No watermark is needed: one state row per calendar day is small enough to retain indefinitely.
    daily_stats_df = (
        read_stream(spark, sales, "receipt_lines", settings)
        .groupBy(day_of().alias("sale_day"))
        .agg(
            count("*").alias("n_lines"),
            count_if(col("quantity").isNull()).alias("n_null_quantities"),
            count_if(col("brand_id") == MISSING).alias("n_missing_brands"),
            avg("quantity").alias("mean_quantity"),
            F.min("quantity").alias("min_quantity"),
            F.max("quantity").alias("max_quantity"),
        )
    )
    table = _profile_table(spark, target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate replayed batches even if their rows are already stored, or Spark's state store would miss them.
        table.add(materialize(batch_df), batch_id)

    run_stream(daily_stats_df, write_batch, target, settings, output_mode="update")
    return table.read()


def read_daily_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the current daily statistics from a table maintained by ``stream_daily_profile``."""
    return _profile_table(spark, path).read()


def stream_model_error(
    spark: SparkSession,
    *,
    sales: str,
    recommender: str,
    target: str,
    settings: StreamSettings = CATCH_UP
) -> DataFrame:
    """Score incoming sales with the saved recommender and track RMSE and cold-start line counts by week of sale.

    sales: input directory of sales files
    recommender: path to the saved customer recommender
    target: path to the weekly error table
    """
    model = load_factor_model(spark, recommender)
    table = _error_table(spark, target)
    lookups = [
        SortedLookup(model.customers, "contact_id"),
        SortedLookup(model.products, "product_id"),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_model = FactorModel(
            *run_concurrently(
                spark, (partial(lookup.rows_for, batch_df) for lookup in lookups)
            )
        )
        scores_by_week = score(batch_df, batch_model, "left").groupBy("week_start")
        totals_df = scores_by_week.agg(
            count("prediction").alias("n_scored"),
            count_if(col("prediction").isNull()).alias("n_cold"),
            F.sum((1 - col("prediction")) ** 2).alias("squared_error"),
        )
        table.add(totals_df, batch_id)

    df = rated_lines(read_stream(spark, sales, "receipt_lines", settings)).filter(
        col("sale_date_date").isNotNull()
    )
    run_stream(
        df.select("line_id", *INTERACTION_KEYS, week_start().alias("week_start")),
        write_batch,
        target,
        settings,
    )
    return read_model_error(spark, target)


def read_model_error(spark: SparkSession, path: str) -> DataFrame:
    """Read the current weekly error metrics from a table maintained by ``stream_model_error``."""
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return (
        _error_table(spark, path)
        .read()
        .select("week_start", "n_scored", "n_cold", rmse.alias("rmse"))
    )


def _basket_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    def merge(partials_df: DataFrame) -> DataFrame:
        return aggregate_baskets(
            partials_df, sort_array(flatten(collect_list("lines"))).alias("lines")
        )

    schema = "sale_day date, shop_id bigint, contact_id bigint, lines array<struct<line_id bigint, product_id bigint>>"
    return MergeOnReadTable(spark, path, schema, BASKET_DISPLAY_KEYS, merge)


def _merge_matrix_entries(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id", "item_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _matrix_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    schema = (
        "user_id bigint, item_id bigint, n_lines bigint, first_day date, last_day date"
    )
    return MergeOnReadTable(
        spark, path, schema, ["user_id", "item_id"], _merge_matrix_entries
    )


def _profile_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    def get_latest_snapshots(snapshots_df: DataFrame) -> DataFrame:
        latest_snapshot = max_by(struct(*snapshots_df.columns), "n_lines")
        return (
            snapshots_df.groupBy("sale_day")
            .agg(latest_snapshot.alias("state"))
            .select("state.*")
        )

    schema = (
        "sale_day date, n_lines bigint, n_null_quantities bigint, n_missing_brands bigint, "
        "mean_quantity double, min_quantity double, max_quantity double"
    )
    return MergeOnReadTable(spark, path, schema, ["sale_day"], get_latest_snapshots)


def _error_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    def merge(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("week_start").agg(
            *(F.sum(name).alias(name) for name in partials_df.columns[1:])
        )

    schema = "week_start date, n_scored bigint, n_cold bigint, squared_error double"
    return MergeOnReadTable(spark, path, schema, ["week_start"], merge)
