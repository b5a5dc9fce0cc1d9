"""Small-file operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the absolute, percent-encoded URI of a path."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toString()

    def mounted_path(self, path: str) -> Path | None:
        """Return the local path, or None if it is only accessible through Hadoop."""
        uri = self._hadoop.makeQualified(self._path(path)).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def file_size(self, path: str) -> int:
        """Return the file size in bytes, or 0 for a directory."""
        if not self.exists(path):
            raise FileNotFoundError(f"there is no file {path}")
        status = self._hadoop.getFileStatus(self._path(path))
        return status.getLen() if status.isFile() else 0

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def first_bytes(self, path: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        return self.first_bytes(path, self.file_size(path)).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job")


class TemporaryFolder(FileSystem):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/locusflow-{uuid.uuid4().hex}"
        self._made = self._path(self.path)
        self._hadoop.mkdirs(self._made)
        self._hadoop.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._hadoop.delete(self._made, True)
        self._hadoop.cancelDeleteOnExit(self._made)
