"""Utilities for small metadata files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, which resolves identically in every session."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raise ``FileExistsError`` if the target exists."""
        target = self._locate(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.uri(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(name), target):
            raise OSError(f"could not move {self.uri(name)} to {self.uri(new_name)}")

    def make_temporary(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a temporary subfolder and return its path and a cleanup function.

        If the function is never called, the subfolder is deleted when the application exits.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        location = self._locate(name)
        self._fs.mkdirs(location)
        self._fs.deleteOnExit(location)

        def cleanup() -> None:
            self._fs.delete(location, True)
            self._fs.cancelDeleteOnExit(location)

        return f"{self.path}/{name}", cleanup

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")
