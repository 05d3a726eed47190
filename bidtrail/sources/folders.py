"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for directory and small-file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._locate()).toString()

    def create(self) -> None:
        self._files.mkdirs(self._locate())

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        self._files.delete(self._locate(), True)

    def delete_on_exit(self) -> None:
        """Like `delete`, but deferred until the application exits."""
        self._files.deleteOnExit(self._locate())

    def holds(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def holds_folder(self, name: str) -> bool:
        """Return whether the named entry is a directory. The entry must exist."""
        return self._files.getFileStatus(self._locate(name)).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        hadoop_path = self._locate()
        if not self._files.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(hadoop_path)
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of the named file or directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"_pending-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(name)):
            raise OSError(f"could not create {self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")
