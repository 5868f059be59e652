"""Folder operations backed by the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._files.exists(self._hadoop_path(self._location, name))

    def create(self, name: str, contents: bytes = b"") -> None:
        """Write a small file at the relative path ``name``, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self._location, name), False)
        ) as file:
            file.write(contents)

    def read(self, name: str) -> bytes:
        """Read the small file at the relative path ``name`` into memory."""
        with closing(self._files.open(self._hadoop_path(self._location, name))) as file:
            return bytes(file.readAllBytes())

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()
