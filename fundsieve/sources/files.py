"""Utilities for small metadata files on any Hadoop-compatible file system: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._files.makeQualified(self._child(f"{prefix}-{uuid4().hex}"))
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._child(uuid4().hex)
        self._files.mkdirs(child)
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders that the caller created."""
        self._files.delete(self._path, True)

    def qualified_path(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def uri_path(self) -> str:
        """Return the absolute, percent-encoded path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getRawPath().rstrip("/")

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, excluding hidden entries."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self) -> str | None:
        """Return the last name that starts with a digit, without fetching the full listing into Python."""
        statuses = self._files.globStatus(self._child("[0-9]*"))
        return statuses[-1].getPath().getName() if statuses else None

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )

    def _child(self, name: str):
        return self._path_class(self._path, name)
