"""Folder listing and small text file I/O on any file system configured for the cluster."""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._escaped = escape_glob(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The folder's fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The folder's absolute, percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield names matching a glob in descending order, or nothing if the folder is missing."""
        entries = (
            self._fs.globStatus(self._new_path(f"{self._escaped}/{pattern}")) or ()
        )
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def usage(self) -> tuple[int, int]:
        """Return the number of files under the folder and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f".{uuid4().hex}.tmp")
        target_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    def remove_temporary(self) -> None:
        """Delete one of this application's temporary folders early; raise for any other folder."""
        if not self._fs.cancelDeleteOnExit(self._path):
            raise ValueError(
                f"{self._path.toString()} is no temporary folder of this application"
            )
        self.remove()

    def remove(self) -> None:
        """Recursively delete a folder created by this application."""
        if not self._fs.delete(self._path, True) and self._fs.exists(self._path):
            raise OSError(f"could not remove {self._path.toString()}")
