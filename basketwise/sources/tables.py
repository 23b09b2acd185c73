"""Schemas and readers for the standard tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from basketwise.sources.commits import current_version
from basketwise.sources.local import as_schema

PANDAS_INDEX = "__index_level_0__"

SALE_FIELDS = (
    "sale_date_date timestamp_ntz, contact_id bigint, shop_id bigint, product_id bigint, "
    "product_sub_category_id bigint, product_category_id bigint, brand_id bigint, quantity double"
)

SCHEMAS = {
    "receipt_lines": f"line_id bigint, {SALE_FIELDS}",
    "export_lines": "file_name string, line_no bigint, line string",
    "product_catalog": "product_id bigint, name string",
    "product_dict": "index_level_0 bigint, name string, exported_at timestamp_ntz",
    "customer_factors": "contact_id bigint, features array<float>",
    "product_factors": "product_id bigint, features array<float>",
    "product_vectors": "product_id bigint, vector array<float>",
    "cluster_centers": "cluster_id bigint, center array<double>",
    "checkout_requests": (
        "request_id bigint, requested_at timestamp_ntz, shop_id bigint, contact_id bigint, "
        "product_id bigint, n_recs int, scanned_products array<bigint>"
    ),
    "offer_log": (
        "offer_id bigint, offered_at timestamp_ntz, shop_id bigint, contact_id bigint, "
        "product_id bigint, recommendations array<bigint>"
    ),
    "trial_visits": (
        "visit_id bigint, visited_at timestamp_ntz, shop_id bigint, contact_id bigint, "
        "product_id bigint, recommendations array<bigint>, shown boolean"
    ),
    "trial_sales": "sale_id bigint, visit_id bigint, product_id bigint, quantity double, amount bigint",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with a standard table's schema, using the current version if it is versioned."""
    schema = as_schema(SCHEMAS[table])
    return (
        spark.read.schema(schema)
        .parquet(current_version(spark, path).path)
        .select(schema.names)
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from a data folder."""
    return read_table(spark, table_path(data_dir, table), table)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read sales from a sales store or plain Parquet, falling back to the pandas index for a missing ``line_id``.

    A store's ``week_start`` partition column is retained so that time filters can use partition pruning.
    """
    schema = as_schema(SCHEMAS["receipt_lines"])
    reader = spark.read.schema(f"{SCHEMAS['receipt_lines']}, {PANDAS_INDEX} bigint")
    sales_df = reader.parquet(current_version(spark, path).path)
    partition_cols = ["week_start"] if ("week_start", "date") in sales_df.dtypes else []
    return sales_df.withColumn("line_id", coalesce("line_id", PANDAS_INDEX)).select(
        *schema.names, *partition_cols
    )
