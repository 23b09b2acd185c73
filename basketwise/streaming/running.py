"""Helpers for reading tables as streams and processing them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketwise.sources.folders import Location
from basketwise.sources.local import as_schema
from basketwise.sources.scratch import scratch_scope
from basketwise.sources.tables import SCHEMAS


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and trigger settings.

    With an ``interval`` such as '30 seconds', the stream runs until stopped. Otherwise it processes all available
    data and terminates.
    """

    files_per_batch: int = 1000
    interval: str | None = None


CATCH_UP = StreamSettings()


def read_stream(
    spark: SparkSession, path: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using a standard table's declared schema."""
    source = Location(spark, path)
    schema = as_schema(SCHEMAS[table_name])
    if source.exists() and not source.is_folder():
        # The file source requires a directory or a glob, so wrap a single file name in a brace glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", settings.files_per_batch
    )
    return reader.option("recursiveFileLookup", "true").parquet(path)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> None:
    """Run the streaming query, calling ``write_batch`` with each micro-batch and its batch ID.

    The checkpoint is stored under ``target`` to keep batch IDs in sync with the table's commits.
    """
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    checkpoint = Location(stream_df.sparkSession, target) / "_checkpoint"
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    query = writer.trigger(**trigger).foreachBatch(scratch_scope()(write_batch)).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
