"""Ingest and audit the point-of-sale export and the product catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from basketwise.jobs.loading import load_catalog, load_sales
from basketwise.operators import exports
from basketwise.operators.catalog import display_names, with_names
from basketwise.sources.scratch import new_scratch_path
from basketwise.sources.tables import load, table_path


def ingest_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export into a new sales store, and read the typed, cleaned sales back."""
    return _load_store(spark, data_dir, history=None).select(*exports.SALE_COLUMNS)


def append_export_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export to a copy of the sales history, and count lines, new lines and customers per week."""
    sales = _load_store(spark, data_dir, history=table_path(data_dir, "receipt_lines"))
    return sales.groupBy("week_start").agg(
        count("*").alias("n_lines"),
        count("file_name").alias("n_new_lines"),
        count_distinct("contact_id").alias("n_customers"),
    )


def export_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw values of each export field and infer its data type."""
    return exports.describe_fields(load(spark, data_dir, "export_lines"))


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's lines by outcome: duplicate, invalid, dropped for missing values or retained."""
    return exports.audit_files(load(spark, data_dir, "export_lines"))


def derive_product_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product dictionary from the names in the export, and flag products missing from the catalogue."""
    return exports.derive_dictionary(
        load(spark, data_dir, "export_lines"), load(spark, data_dir, "product_catalog")
    )


def load_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product dictionary exports into a copy of the catalogue, and read it back."""
    return load_catalog(
        spark,
        dictionary=table_path(data_dir, "product_dict"),
        initial=table_path(data_dir, "product_catalog"),
        catalog=new_scratch_path(spark, "catalog"),
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def clean_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the stock codes from product names, for display."""
    return display_names(load(spark, data_dir, "product_catalog"))


def lookup_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the product display name for each request, dropping requests for unknown products."""
    requests = (
        load(spark, data_dir, "checkout_requests")
        .select("request_id", "product_id")
        .distinct()
    )
    return with_names(
        requests,
        load(spark, data_dir, "product_catalog"),
        how="inner",
        spread_by=["request_id"],
    )


def _load_store(spark: SparkSession, data_dir: str, history: str | None) -> DataFrame:
    return load_sales(
        spark,
        export=table_path(data_dir, "export_lines"),
        history=history,
        store=new_scratch_path(spark, "sales"),
        quarantine=new_scratch_path(spark, "quarantine"),
    )
