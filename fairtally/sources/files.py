"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# By default, a file stream ignores new files that are over a week older than the latest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class StorageDirectory:
    """A directory on HDFS, an object store or local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries, or return an empty list if it is missing."""
        if not self._files.exists(self._at(name)):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str) -> None:
        """Create a subdirectory."""
        self._files.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self._files.exists(self._at(target)):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller created."""
        self._files.delete(self._at(name), True)
