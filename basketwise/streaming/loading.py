"""Streaming ingestion of export lines and product dictionary rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketwise.jobs.loading import SalesStore, set_aside
from basketwise.operators.catalog import latest_names
from basketwise.session import run_concurrently
from basketwise.sources.catalog import read_catalog, streamed_catalog
from basketwise.streaming.running import (
    CATCH_UP,
    StreamSettings,
    read_stream,
    run_stream,
)


def stream_sales(
    spark: SparkSession,
    *,
    export: str,
    store: str,
    quarantine: str,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Stream export lines into the sales store, dropping duplicates regardless of how late they arrive.

    export: input directory of Parquet files containing export lines
    store: path to the sales store
    quarantine: output path for invalid lines, with their file name and line number
    """
    sales_store = SalesStore(spark, store)
    lines_df = read_stream(spark, export, "export_lines", settings)
    run_stream(
        lines_df,
        lambda batch_df, _: sales_store.load(batch_df, quarantine),
        store,
        settings,
    )
    return sales_store.read()


def stream_catalog(
    spark: SparkSession,
    *,
    dictionary: str,
    catalog: str,
    quarantine: str,
    initial: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Upsert dictionary rows into a catalog in any arrival order; older exports never overwrite newer ones.

    dictionary: input directory of product dictionary exports
    catalog: path to the target catalog, which other jobs can read like any other catalog
    quarantine: output path for rows with a null ID
    initial: optional seed catalog; streamed rows always take precedence over its names
    """
    table = streamed_catalog(spark, catalog)
    if initial:
        seed_columns = {
            "delivered": lit(False),
            "exported_at": lit(None).cast("timestamp_ntz"),
        }
        table.add(read_catalog(spark, initial).withColumns(seed_columns), 0)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        steps = [
            partial(
                set_aside,
                batch_df.filter(col("product_id").isNull()),
                quarantine,
                batch_df.columns,
            ),
            partial(
                table.add,
                latest_names(batch_df).withColumn("delivered", lit(True)),
                batch_id + 1,
            ),
        ]
        run_concurrently(spark, steps)

    updates_df = read_stream(spark, dictionary, "product_dict", settings)
    run_stream(
        updates_df.withColumnRenamed("index_level_0", "product_id"),
        upsert,
        catalog,
        settings,
    )
    return table.read().select("product_id", "name", "exported_at")
