"""Directory and marker file operations on any file system accessible to the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A local, HDFS or object store path. Intended for marker files and listings, not data I/O."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, with the scheme and working directory resolved."""
        return self._files.makeQualified(self._path).toString()

    def same_as(self, other: Location) -> bool:
        """Return whether the two paths are equal when fully qualified."""
        return self.qualified() == other.qualified()

    def size(self) -> int:
        """Return the recursive size in bytes, or 0 if the path does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children; empty if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create this directory and mark it for deletion on application exit; fail if it exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def created_briefly(self) -> Iterator[None]:
        """Create this directory and delete it when the context exits; fail if it already exists."""
        self.create_temporary()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
