"""Lightweight metadata operations on the Hadoop FileSystem that Spark uses for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = (
            self._system.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        """Return whether an entry, or the directory itself, exists."""
        return self._system.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether an entry, or the path itself, is a regular file."""
        return self._system.isFile(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. It must not already exist."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._at(name)):
            raise FileExistsError(self.child(name))

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Reserve a subdirectory with a unique random name. It is created on the first write."""
        name = f"{prefix}{uuid.uuid4().hex}"
        return OwnedFolder(self, name)

    def _at(self, name: str):
        return self._hadoop_path(self.child(name))


class OwnedFolder:
    """A directory named and written by this process. The library never deletes any other kind."""

    def __init__(self, parent: Folder, name: str):
        self._parent = parent
        self.name = name
        self.path = parent.child(name)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._parent._system.delete(self._parent._at(self.name), True)
