"""Atomic publishing of versioned output folders.

Each run writes a new numbered folder under the output location and commits it with a marker file.
Readers use the latest committed folder, so an interrupted run is never visible and cannot corrupt
the previous output. Nothing is renamed or deleted, which also suits object stores; old versions are
left to the storage retention policy. Assumes a single writer per location.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from recallmill.sources.folders import Folder
from recallmill.sources.tables import write_table

PUBLISHED_MARKER = "_PUBLISHED"
LABEL_FILE = "_LABEL"
VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})")


class Versions:
    """Manages the versions under one output location, numbered from 1."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root.rstrip("/")
        self._folder = Folder(spark, root)
        self._known = range(1, 1)

    def path(self, version: int) -> str:
        """Return the folder path for ``version``."""
        return f"{self._root}/{_format_version_name(version)}"

    def latest(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        return next(filter(self._is_published, reversed(self._started())), 0)

    def current(self) -> str | None:
        """Return the path of the latest published version, if any."""
        return self.path(version) if (version := self.latest()) else None

    def label(self) -> str | None:
        """Return the label identifying the inputs of the latest published version, if any."""
        return self._label(self.latest())

    @contextmanager
    def publish(self, label: str = "", resume: bool = False) -> Iterator[str]:
        """Yield a new version folder to write to, and publish it if the block exits without error.

        With ``resume``, reuse the last version if it is unpublished and has the same label.
        """
        version = self._started().stop - 1
        if not resume or self._label(version) != label or self._is_published(version):
            version += 1
            self._folder.create(
                f"{_format_version_name(version)}/{LABEL_FILE}", label.encode()
            )
        yield self.path(version)
        self._mark(version)

    def _mark(self, version: int) -> None:
        self._folder.create(f"{_format_version_name(version)}/{PUBLISHED_MARKER}")

    def _started(self) -> range:
        """Return the version numbers in use. Once some are cached, only probe for newer ones."""
        if not self._known:
            matches = filter(
                None, map(VERSION_NAME_PATTERN.fullmatch, self._folder.names())
            )
            versions = [int(match[1]) for match in matches]
            self._known = range(min(versions, default=1), max(versions, default=0) + 1)
        while self._folder.has(_format_version_name(self._known.stop)):
            self._known = range(self._known.start, self._known.stop + 1)
        return self._known

    def _label(self, version: int) -> str | None:
        label_path = f"{_format_version_name(version)}/{LABEL_FILE}"
        return (
            self._folder.read(label_path).decode()
            if self._folder.has(label_path)
            else None
        )

    def _is_published(self, version: int) -> bool:
        return self._folder.has(f"{_format_version_name(version)}/{PUBLISHED_MARKER}")


def _format_version_name(version: int) -> str:
    return f"v{version:06d}"


def resolve_current_folder(spark: SparkSession, location: str) -> str:
    """Return the path of the latest published version, falling back to ``location`` itself."""
    return Versions(spark, location).current() or location


def publish_table(df: DataFrame, location: str, name: str) -> DataFrame:
    """Publish ``df`` as the only table in a new version and read it back."""
    with Versions(df.sparkSession, location).publish() as folder:
        return write_table(df, folder, name)
