"""Read the corpus tables.

``documents``      doc_id, text, lang, source, n_chars
``labels``         doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
``benchmark``      item_id, text
``pages``          page_id, url, html
``conversations``  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from basketwise.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table))
