"""Saving and loading models.

A model is a folder of standard tables with a ``settings.json``. Saving publishes a new version atomically, so readers
never see a partial write. The loaders also accept an unversioned folder with those tables, or a model saved by MLlib.
"""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from basketwise.models import (
    ClusterSettings,
    EmbeddingSettings,
    FactorModel,
    FactorSettings,
)
from basketwise.session import run_concurrently
from basketwise.sources.commits import current_version, stage_new_version
from basketwise.sources.folders import Location
from basketwise.sources.local import create_small_dataframe
from basketwise.sources.tables import SCHEMAS, load, table_path

SETTINGS_FILE = "settings.json"
REPORT_FILE = "report.json"

Settings = FactorSettings | EmbeddingSettings | ClusterSettings


def save_factor_model(
    model: FactorModel, path: str, settings: FactorSettings, report: object = None
) -> FactorModel:
    """Publish the customer recommender and return the reloaded model."""
    float_features = col("features").cast("array<float>")
    tables = {
        "customer_factors": model.customers.withColumn("features", float_features),
        "product_factors": model.products.withColumn("features", float_features),
    }
    return FactorModel(*_save(tables, path, settings, report))


def save_vectors(
    vectors: DataFrame, path: str, settings: EmbeddingSettings, report: object = None
) -> DataFrame:
    """Publish product vectors and return the reloaded table."""
    return _save({"product_vectors": vectors}, path, settings, report)[0]


def save_centers(
    centers: DataFrame, path: str, settings: ClusterSettings, report: object = None
) -> DataFrame:
    """Publish cluster centres and return the reloaded table."""
    return _save({"cluster_centers": centers}, path, settings, report)[0]


def load_factor_model(spark: SparkSession, path: str) -> FactorModel:
    """Load the customer recommender."""
    folder = current_version(spark, path)
    if _is_mllib_model(folder):
        model = ALSModel.load(folder.path)
        bigint_id = col("id").cast("bigint")
        return FactorModel(
            model.userFactors.select(bigint_id.alias("contact_id"), "features"),
            model.itemFactors.select(bigint_id.alias("product_id"), "features"),
        )
    return FactorModel(
        load(spark, folder.path, "customer_factors"),
        load(spark, folder.path, "product_factors"),
    )


def load_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Load product vectors with columns ``product_id, vector``."""
    folder = current_version(spark, path)
    if _is_mllib_model(folder):
        return word_vectors(Word2VecModel.load(folder.path))
    return load(spark, folder.path, "product_vectors")


def load_centers(spark: SparkSession, path: str) -> DataFrame:
    """Load cluster centres with columns ``cluster_id, center``."""
    folder = current_version(spark, path)
    if _is_mllib_model(folder):
        return center_table(spark, KMeansModel.load(folder.path).clusterCenters())
    return load(spark, folder.path, "cluster_centers")


def load_settings(
    spark: SparkSession, path: str, settings_cls: type[Settings]
) -> Settings:
    """Load the settings that a model was fitted with."""
    return settings_cls(**(current_version(spark, path) / SETTINGS_FILE).read_json())


def load_report(spark: SparkSession, path: str) -> object:
    """Load a model's training report, or return ``None`` if it has none."""
    report_file = current_version(spark, path) / REPORT_FILE
    return report_file.read_json() if report_file.exists() else None


def verify_saved_table(fitted: DataFrame, loaded: DataFrame) -> None:
    """Raise if the loaded rows differ from the fitted rows, compared at the stored precision."""
    expected = fitted.select(
        *(col(field.name).cast(field.dataType) for field in loaded.schema)
    )
    row_hash = xxhash64(*loaded.columns).alias("row")
    signed_hashes = expected.select(row_hash, lit(1).alias("sign")).union(
        loaded.select(row_hash, lit(-1))
    )
    count_diffs = signed_hashes.groupBy("row").agg(F.sum("sign").alias("surplus"))
    if not count_diffs.filter(col("surplus") != 0).isEmpty():
        raise RuntimeError("the saved model differs from the fitted one")


def word_vectors(model: Word2VecModel) -> DataFrame:
    """Extract product vectors from a Word2Vec model whose vocabulary is product ids."""
    return model.getVectors().select(
        col("word").cast("bigint").alias("product_id"),
        vector_to_array("vector", "float32").alias("vector"),
    )


def center_table(spark: SparkSession, centers) -> DataFrame:
    """Convert a matrix of cluster centres to a DataFrame with zero-based cluster ids."""
    return create_small_dataframe(spark, enumerate(centers), SCHEMAS["cluster_centers"])


def _save(
    tables: Mapping[str, DataFrame], path: str, settings: Settings, report: object
) -> list[DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    with stage_new_version(spark, path) as folder:
        writes = (
            partial(df.write.parquet, table_path(folder.path, name))
            for name, df in tables.items()
        )
        run_concurrently(spark, writes)
        (folder / SETTINGS_FILE).write_json(asdict(settings))
        if report is not None:
            (folder / REPORT_FILE).write_json(report)
    version_path = current_version(spark, path).path
    return [
        spark.read.schema(df.schema).parquet(table_path(version_path, name))
        for name, df in tables.items()
    ]


def _is_mllib_model(folder: Location) -> bool:
    return (folder / "metadata").exists()
