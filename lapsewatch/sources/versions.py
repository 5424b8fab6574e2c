"""Atomic replacement of outputs using versioned directories.

Each write goes to a new ``version=N`` directory and becomes visible once its commit marker exists.
Nothing is overwritten or deleted, so an interrupted job does not affect readers and a job can read
the output it is replacing.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from lapsewatch.sources import files

_VERSION_PREFIX = "version="
_COMMIT_MARKER = "_COMMITTED.json"


def with_version_column(schema: StructType) -> StructType:
    """Append the ``version`` partition column to a schema."""
    return StructType([*schema, StructField("version", IntegerType())])


@dataclass(frozen=True)
class Version:
    """A committed version directory and its commit metadata (``notes``)."""

    number: int
    path: str
    notes: dict[str, Any]


@dataclass(frozen=True)
class VersionedFolder:
    """Manages the versions of one output. Supports one writer at a time and concurrent readers.

    The writer can set ``since`` to its last version number, which skips older versions and avoids
    a directory listing.
    """

    spark: SparkSession
    path: str
    since: int | None = None

    def path_of(self, version_number: int) -> str:
        """Return the directory path for a version."""
        return f"{self.path}/{_VERSION_PREFIX}{version_number}"

    def next_path(self) -> str:
        """Return the next version's path, numbered after all existing ones, committed or not."""
        return self.path_of(max(self._numbers(), default=0) + 1)

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without error."""
        path = self.next_path()
        yield path
        files.write_json(self.spark, f"{path}/{_COMMIT_MARKER}", metadata)

    def note(self, **metadata: Any) -> None:
        """Commit a metadata-only version."""
        files.write_json(self.spark, f"{self.next_path()}/{_COMMIT_MARKER}", metadata)

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first.

        A version with ``commits_with`` in its metadata is committed only once that file also exists.
        This lets one shared marker commit versions in several directories atomically.
        """
        for version_number in sorted(self._numbers(), reverse=True):
            path = self.path_of(version_number)
            if files.exists(self.spark, f"{path}/{_COMMIT_MARKER}"):
                metadata = files.read_json(self.spark, f"{path}/{_COMMIT_MARKER}")
                shared_marker = metadata.get("commits_with")
                if shared_marker is None or files.exists(
                    self.spark, f"{self.path}/{shared_marker}"
                ):
                    yield Version(version_number, path, metadata)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return next(self.history(), None) is not None

    def latest(self) -> Version:
        """Return the latest committed version."""
        version = next(self.history(), None)
        if version is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return version

    def read_parquet(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read paths from several versions into one DataFrame, adding a ``version`` column."""
        reader = self.spark.read.schema(with_version_column(schema))
        return (reader.option("basePath", self.path) if paths else reader).parquet(
            *paths
        )

    def _is_taken(self, version_number: int) -> bool:
        return files.exists(self.spark, self.path_of(version_number))

    def _numbers(self) -> list[int]:
        if self.since and (
            recent_numbers := list(takewhile(self._is_taken, count(self.since)))
        ):
            return recent_numbers
        names = files.list_names(self.spark, self.path)
        return [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
