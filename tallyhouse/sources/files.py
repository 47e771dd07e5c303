"""File and folder operations on any Hadoop file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A ``pathlib``-style wrapper for a path or URI on a Hadoop file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted entry names matching a glob ``pattern``; empty for a missing folder."""
        entries = self._fs.globStatus((self / pattern)._path) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this folder matches a glob ``pattern``."""
        return bool(self._fs.globStatus((self / pattern)._path))

    def size(self) -> int:
        """Return the total size in bytes of files at or below this path or glob; 0 if missing."""
        entries = self._fs.globStatus(self._path) or ()
        return sum(
            self._fs.getContentSummary(entry.getPath()).getLength() for entry in entries
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def new_temporary_folder(self, name: str) -> TemporaryFolder:
        """Create a subfolder that is deleted when the application exits."""
        return TemporaryFolder(self._spark, f"{self.uri}/{name}")


class TemporaryFolder(Location):
    """A temporary folder that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(self.uri)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now, rather than when the application exits."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
