"""Save and load the quality classifier and the language model, each stored as arrays plus its ``settings``."""

from dataclasses import asdict, fields
from math import prod
from typing import TypeVar

from pyspark.sql import SparkSession

from basketwise.llm.array_sums import PAGE_SCHEMA, array_to_pages, sum_pages
from basketwise.llm.batches import each_row
from basketwise.sources.commits import current_version, stage_new_version
from basketwise.sources.local import create_small_dataframe

DESCRIPTION_FILE = "model.json"

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Publish a model as the latest version under ``path``."""
    arrays = {
        field.name: getattr(model, field.name)
        for field in fields(model)
        if field.name != "settings"
    }
    with stage_new_version(spark, path) as version_dir:
        for name, array in arrays.items():
            pages = (page.values() for page in each_row(array_to_pages(array.ravel())))
            create_small_dataframe(spark, pages, PAGE_SCHEMA).write.parquet(
                (version_dir / name).path
            )
        shapes = {name: array.shape for name, array in arrays.items()}
        (version_dir / DESCRIPTION_FILE).write_json(
            {"settings": asdict(model.settings), "shapes": shapes}
        )


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load the latest version of a ``QualityModel`` or a ``MixingModel``."""
    version_dir = current_version(spark, path)
    metadata = (version_dir / DESCRIPTION_FILE).read_json()
    arrays = {
        name: sum_pages(
            spark.read.schema(PAGE_SCHEMA).parquet((version_dir / name).path),
            prod(shape),
        ).reshape(shape)
        for name, shape in metadata["shapes"].items()
    }
    saved_settings = metadata["settings"].items()
    settings_kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in saved_settings
    }
    settings_cls = next(
        field.type for field in fields(model_cls) if field.name == "settings"
    )
    return model_cls(**arrays, settings=settings_cls(**settings_kwargs))
