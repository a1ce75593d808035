"""Hadoop file system operations that Spark's readers and writers do not expose."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of this path."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each file matching this glob pattern, keyed by path."""
        statuses = self._fs.globStatus(self._path) or ()
        return {status.getPath().toString(): status.getLen() for status in statuses}

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, content: str = "") -> None:
        """Write a small UTF-8 file, such as a marker file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()


class ManagedDirectory(Location):
    """A randomly named directory owned by this run, so cleanup never deletes other data."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = f"{parent.rstrip('/')}/{name}-{uuid4().hex[:16]}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
