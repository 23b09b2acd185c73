"""Exact and approximate profiles of the sales history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketwise.functions.dates import week_number
from basketwise.jobs.exploring import profile_sales
from basketwise.operators import profiling, sketches
from basketwise.operators.splits import is_recent, recent_lines
from basketwise.sources.tables import load, table_path

EARLIEST_LINES_SHOWN = 3


def profile_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sales column: data type, null, -1 sentinel and distinct counts, plus the range of quantity."""
    return profile_sales(spark, sales=table_path(data_dir, "receipt_lines"))


def interaction_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and sparsity of the customer-product matrix, for all sales and for the training window."""
    sales = load(spark, data_dir, "receipt_lines")
    return profiling.matrix_stats(sales, {"all": lit(True), "recent": is_recent(sales)})


def interaction_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the interaction matrix's row, user and item counts and its sparsity as labelled text for a report."""
    return profiling.matrix_report(interaction_matrix_stats(spark, data_dir))


def earliest_recent_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest sales in the training window, to verify its actual start date."""
    recent = recent_lines(load(spark, data_dir, "receipt_lines"))
    lines = recent.select(
        "line_id",
        "sale_date_date",
        "contact_id",
        "product_id",
        week_number().alias("week_of_year"),
    )
    return profiling.earliest_lines(lines, EARLIEST_LINES_SHOWN)


def model_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly sales coverage of the saved models and the catalogue, to help decide when to retrain."""
    tables = (
        "receipt_lines",
        "customer_factors",
        "product_factors",
        "product_vectors",
        "product_catalog",
    )
    return profiling.weekly_coverage(
        *(load(spark, data_dir, table) for table in tables)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every sales column in a single scan."""
    return sketches.estimate_distinct(load(spark, data_dir, "receipt_lines"))


def approx_rolling_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the training matrix size for each week over a trailing 15-week window."""
    return sketches.rolling_matrix_size(load(spark, data_dir, "receipt_lines"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quantity and of line counts per basket, customer and product."""
    return sketches.sales_quantiles(load(spark, data_dir, "receipt_lines"))


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (shared cards and best sellers) whose line counts would dominate training."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "receipt_lines"))
