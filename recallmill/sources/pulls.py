"""Sources for reading landed pulls from tables or JSON files."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from recallmill.functions.parsing import whole_number
from recallmill.schemas import PULL_MANIFESTS_SCHEMA
from recallmill.sources.tables import read_validated_table, table_path


class Pulls(Protocol):
    """Interface for reading landed pages and completed pulls' manifests from ``locations``."""

    locations: list[str]

    def files(self) -> DataFrame:
        """Return the ``pull_id``, ``file_name`` and ``body`` of every landed file."""

    def manifests(self) -> DataFrame:
        """Return one manifest per completed pull."""


class TablePullSource(Pulls):
    """Pull source backed by a folder's ``raw_pages`` and ``pull_manifests`` tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.locations = [
            table_path(folder, "raw_pages"),
            table_path(folder, "pull_manifests"),
        ]

    def files(self) -> DataFrame:
        """Read the ``raw_pages`` table."""
        return read_validated_table(self._spark, self._folder, "raw_pages")

    def manifests(self) -> DataFrame:
        """Read the ``pull_manifests`` table."""
        return read_validated_table(self._spark, self._folder, "pull_manifests")


class FolderPullSource(Pulls):
    """Pull source backed by JSON files under ``root``, with one folder per pull."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.locations = [root]

    def files(self) -> DataFrame:
        """Read all page files. Spark skips empty files, so the page audit reports them missing."""
        files = self._named("*_page_*.json").text(self.locations, wholetext=True)
        return files.select(
            _pull_id(), "_metadata.file_name", F.col("value").alias("body")
        )

    def manifests(self) -> DataFrame:
        """Every ``manifest.json``."""
        file_schema = PULL_MANIFESTS_SCHEMA[1:]
        reader = self._named("manifest.json").schema(file_schema)
        manifests = reader.json(self.locations, multiLine=True, mode="FAILFAST")
        return manifests.select(_pull_id(), *file_schema.names)

    def _named(self, pattern: str) -> DataFrameReader:
        return self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=pattern
        )


def _pull_id() -> Column:
    """Derive the pull ID from the parent folder: its name if numeric, else a hash of its path."""
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    numeric_id = whole_number(F.substring_index(folder, "/", -1))
    return F.coalesce(numeric_id, F.xxhash64(folder)).alias("pull_id")
