"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports: a shared mount, HDFS, S3 or GCS."""

import io
from typing import BinaryIO

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from basketwise.sources.folders import Location

BUFFER_BYTES = 2**16


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as Spark resolves it, so that every node refers to the same location."""
    location = Location(spark, path)
    uri = location.file_system.makeQualified(location.handle).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def create_file(uri: str) -> BinaryIO:
    """Open a new file for writing, with no compression regardless of the file extension."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def open_seekable(uri: str, buffer_bytes: int = BUFFER_BYTES) -> BinaryIO:
    """Open a file for buffered random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), buffer_bytes)
