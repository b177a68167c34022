"""Hadoop file system operations that Spark's readers and writers do not provide.

None of these operations deletes files.
"""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the partition directory name that Spark writes for a column value."""
    catalog_utils = (
        spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    )
    return catalog_utils.getPartitionPathString(column, value)


class Folder:
    """A directory on any Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def depth(self) -> int:
        """Return the number of segments in the directory's absolute path."""
        return self._files.makeQualified(self._root).depth()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory called `name`."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        entries = self._files.listStatus(self._root) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the name that sorts last among those matching a glob pattern."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def copy(self, name: str, target: str) -> None:
        """Copy a file or directory to a new path, which may be on another file system."""
        conf = self._files.getConf()
        target_path = self._new_path(target)
        copy_args = (
            self._files,
            self._child(name),
            target_path.getFileSystem(conf),
            target_path,
        )
        self._hadoop.FileUtil.copy(*copy_args, False, False, conf)

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")
