"""A versioned table partitioned by snapshot date, with partition-level reads and overwrites."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lapsewatch.columns import SNAPSHOT_COL
from lapsewatch.functions.expressions import nested_literal
from lapsewatch.sources import files
from lapsewatch.sources.versions import Version, VersionedFolder, with_version_column


def write_by_snapshot(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by snapshot date.

    Each task writes its own files, which avoids shuffling the wide rows.
    """
    rows.write.partitionBy(SNAPSHOT_COL).parquet(path, compression="zstd")


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table stored under ``version=N/snapshot_date=D``.

    Each version's commit metadata lists the snapshots it completed, including empty ones, and a
    snapshot is read from the latest version that lists it. Several snapshots can therefore be
    replaced atomically without touching the others, and an interrupted backfill can resume from
    the metadata.
    """

    folder: VersionedFolder

    def replace(self, rows: DataFrame, snapshots: Sequence[date]) -> None:
        """Replace the entire table with ``rows``, which cover ``snapshots``."""
        self.replace_snapshots(rows, snapshots, whole_table=True)

    def replace_snapshots(
        self, rows: DataFrame, snapshots: Sequence[date], **metadata: Any
    ) -> None:
        """Replace the given snapshots with ``rows``, leaving all other snapshots unchanged."""
        metadata |= {"snapshots": list(snapshots), "schema": rows.schema.jsonValue()}
        with self.folder.new_version(**metadata) as path:
            write_by_snapshot(rows, path)

    def finished(self) -> dict[date, Version]:
        """Map each committed snapshot to its current version, in date order."""
        version_by_snapshot: dict[date, Version] = {}
        for version in self.folder.history():
            for snapshot in version.notes["snapshots"]:
                version_by_snapshot.setdefault(date.fromisoformat(snapshot), version)
            if version.notes.get("whole_table"):
                break
        return dict(sorted(version_by_snapshot.items()))

    def schema(self) -> StructType:
        """Return the table schema, with columns in storage order."""
        return StructType.fromJson(self.folder.latest().notes["schema"])

    def read(self, snapshots: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for the given snapshots."""
        spark = self.folder.spark
        schema = self.schema()
        versions = self.finished()
        selected_snapshots = (
            versions.keys() if snapshots is None else versions.keys() & set(snapshots)
        )
        partition_paths = [
            f"{versions[snapshot].path}/{SNAPSHOT_COL}={snapshot}"
            for snapshot in sorted(selected_snapshots)
        ]
        existing_paths = [path for path in partition_paths if files.exists(spark, path)]
        return self.folder.read_parquet(existing_paths, schema).selectExpr(
            *schema.names
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream every row written to the table directory, with the ``version`` that wrote it.

        Files are visible before their commit, and some are never committed or are later superseded.
        Retain the rows that match ``may_count``, and expose only those that match ``is_current``.
        """
        reader = self.folder.spark.readStream.schema(with_version_column(self.schema()))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(self.folder.path)

    def is_current(self, version_col: str) -> Column:
        """Return a predicate for rows whose ``version_col`` is their snapshot's current version."""
        version_by_snapshot = {
            str(snapshot): version.number
            for snapshot, version in self.finished().items()
        }
        current_version = nested_literal(version_by_snapshot, "map<string, int>")[
            col(SNAPSHOT_COL).cast("string")
        ]
        return col(version_col) == current_version

    def may_count(self, version_col: str) -> Column:
        """Return a predicate for rows whose version is current or may still be committed."""
        # Order matters: read the latest version first so a commit between the lookups is not missed.
        return (col(version_col) > self.folder.latest().number) | self.is_current(
            version_col
        )
