"""Marker files and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Use for metadata only, never for data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._fs.exists(self._entry(name))

    def file_size(self, name: str) -> int:
        """Return the size of a file in bytes, or 0 if the entry is a directory."""
        status = self._fs.getFileStatus(self._entry(name))
        return status.getLen() if status.isFile() else 0

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def write(self, name: str, text: str = "") -> None:
        """Write a small text file, creating the directory if needed."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
