"""Jobs that profile the sales table and publish holdout splits."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.jobs.loading import SalesStore
from basketwise.jobs.reporting import report
from basketwise.operators import splits
from basketwise.operators.profiling import profile_columns
from basketwise.sources.commits import current_version, stage_new_version
from basketwise.sources.tables import read_sales

SIZES_FILE = "_sizes.json"


def profile_sales(spark: SparkSession, *, sales: str) -> DataFrame:
    """Profile each column's type, nulls, -1 sentinels and distinct values, with summary statistics for quantity.

    sales: path to the sales table, read with its stored schema; internal metadata columns are excluded
    """
    sales_df = spark.read.parquet(current_version(spark, sales).path)
    return profile_columns(
        sales_df.drop(*SalesStore.BOOKKEEPING)
        if "commit" in sales_df.columns
        else sales_df
    )


def split_lines(
    spark: SparkSession,
    *,
    sales: str,
    target: str,
    share: float = splits.HOLDOUT_SHARE,
    seed: int = splits.LINE_SEED,
) -> DataFrame:
    """Split sales line items deterministically into training and test sets.

    sales: path to the sales table
    target: output path for the line items, partitioned by split
    share: probability that a line item is held out
    seed: random seed for the split
    """
    return _publish_splits(
        splits.hold_out_lines(read_sales(spark, sales).drop("week_start"), share, seed),
        target,
    )


def split_customers(
    spark: SparkSession,
    *,
    sales: str,
    target: str,
    share: float = splits.HOLDOUT_SHARE,
    seed: int = splits.CUSTOMER_SEED,
) -> DataFrame:
    """Split customers deterministically into training and validation sets, keeping each customer's sales together.

    sales: path to the sales table
    target: output path for the line items, partitioned by split
    share: probability that a customer is held out
    seed: random seed for the split
    """
    return _publish_splits(
        splits.hold_out_customers(
            read_sales(spark, sales).drop("week_start"), share, seed
        ),
        target,
    )


def _publish_splits(splits_df: DataFrame, target_path: str) -> DataFrame:
    spark = splits_df.sparkSession
    with stage_new_version(spark, target_path) as staging_dir:
        splits_df.write.mode("append").partitionBy("side").parquet(staging_dir.path)
        (staging_dir / SIZES_FILE).write_json(
            report("split", splits.summarize_splits(splits_df))
        )
    return spark.read.schema(splits_df.schema).parquet(
        current_version(spark, target_path).path
    )
