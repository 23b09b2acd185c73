"""Path utilities for any Hadoop file system that Spark is configured to use."""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, identified by a local path or a Hadoop-compatible URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.handle)

    def is_folder(self) -> bool:
        return self.file_system.isDirectory(self.handle)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self.file_system.globStatus((self / pattern).handle) or []
        ]

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern."""
        return bool(self.file_system.globStatus((self / pattern).handle))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self.file_system.getContentSummary(self.handle).getLength()

    def create_folder(self) -> None:
        """Create this folder, raising ``FileExistsError`` if the path already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.file_system.mkdirs(self.handle)

    def rename_to(self, target: "Location") -> None:
        """Rename this folder to ``target``, which must not already exist."""
        renamed = not target.exists() and self.file_system.rename(
            self.handle, target.handle
        )
        # If a concurrent writer creates the target after the existence check, Hadoop moves this folder inside it.
        if not renamed or (target / self.handle.getName()).exists():
            raise FileExistsError(f"could not rename {self.path} to {target.path}")

    def write_json(self, content: object) -> None:
        stream = self.file_system.create(self.handle, False)
        try:
            stream.write(
                json.dumps(content, indent=2, ensure_ascii=False, default=str).encode()
            )
        finally:
            stream.close()

    def read_json(self) -> object:
        stream = self.file_system.open(self.handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    @cached_property
    def handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location):
        self.location = parent / f"basketwise-scratch-{uuid.uuid4().hex}"
        self.location.create_folder()
        self.location.file_system.deleteOnExit(self.location.handle)

    def remove(self) -> None:
        self.location.file_system.cancelDeleteOnExit(self.location.handle)
        self.location.file_system.delete(self.location.handle, True)
