"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._locate(name))

    def create(self, name: str = "") -> None:
        """Create a directory if it does not exist."""
        self._system.mkdirs(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._system.globStatus(self._locate(pattern)) or ()
        ]

    def holds_more_than(self, size_bytes: int) -> bool:
        """Return whether the path is a directory whose total file size exceeds ``size_bytes``."""
        summary = self._system.getContentSummary(self._locate(""))
        return summary.getDirectoryCount() > 0 and summary.getLength() > size_bytes

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name}")
