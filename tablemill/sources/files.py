"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so paths resolve the same way as in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a Hadoop glob, sorted by name."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path that `glob` would return, without fetching the rest from the JVM."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().toString() if statuses else None

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus((self / pattern)._path) or []

    def uri(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise `FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.pending")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            self._fs.delete(temp_file._path, False)
            raise FileExistsError(self.path)


class OwnedFolder(Location):
    """A uniquely named directory created by this run, and the only kind of location it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.path}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
