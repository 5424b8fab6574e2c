"""Upserts into Parquet at a cost that follows the batch, not the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapsewatch.operators.duplicates import latest_per_key
from lapsewatch.sources.versions import Version, VersionedFolder

# Merges rows from several batches, told apart by ``version``, into one row per key.
MergeFunction = Callable[[DataFrame], DataFrame]

MERGE_FAN_IN = 16


class MicroBatch(NamedTuple):
    """A micro-batch. Numbers start again at 0 under a new checkpoint, which is a new ``stream``."""

    stream: str
    number: int


class _Segment(NamedTuple):
    version: int
    batches: int


def upsert_by_key(keys: Sequence[str]) -> MergeFunction:
    """The plain upsert: a key's row from a later batch replaces that from an earlier one."""
    return lambda rows: latest_per_key(rows, keys, "version")


def append_only(rows: DataFrame) -> DataFrame:
    """For tables in which no key comes in two batches."""
    return rows


@dataclass
class UpsertTable:
    """Each batch is stored as its own version, and reading combines them.

    Whenever the last ``fan_in`` versions hold equally many batches, they are merged into one. So a
    row is rewritten only a few times ever. A batch must hold one row per key.
    """

    folder: VersionedFolder
    schema: StructType
    combine: MergeFunction
    fan_in: int = MERGE_FAN_IN
    _last_written: int | None = field(default=None, init=False)

    def write_batch(self, changes: DataFrame, batch: MicroBatch) -> None:
        """Store a micro-batch exactly once, however often a restart replays it."""
        newest = next(self._recent().history(), None)
        last = MicroBatch(*newest.notes["batch"]) if newest else None
        if last and last.stream != batch.stream:
            raise ValueError(
                f"{self.folder.path} was filled under another checkpoint."
                " Restore that checkpoint, or stream into a new output folder."
            )
        if last and last.number >= batch.number:
            # The rows are here already, but the stream saves its state only as they are consumed.
            changes.write.format("noop").mode("append").save()
            return
        parts = self._commit(changes, batch, 1, _get_segments(newest))
        while (
            len(parts) >= self.fan_in
            and parts[-self.fan_in].batches == parts[-1].batches
        ):
            older, merged = parts[: -self.fan_in], parts[-self.fan_in :]
            batches = sum(part.batches for part in merged)
            parts = self._commit(self._combined(merged), batch, batches, older)

    def read(self) -> DataFrame:
        """The current rows."""
        return self._combined(self._parts())

    def live_paths(self) -> list[str]:
        """The versions that make up the table, oldest first; all others are no longer read."""
        return [self.folder.path_of(part.version) for part in self._parts()]

    def _parts(self) -> list[_Segment]:
        return _get_segments(next(self.folder.history(), None))

    def _recent(self) -> VersionedFolder:
        """The writer's view, which lists all versions for a stream's first batch only."""
        return replace(self.folder, since=self._last_written)

    def _commit(
        self, rows: DataFrame, batch: MicroBatch, batches: int, older: list[_Segment]
    ) -> list[_Segment]:
        with self._recent().new_version(
            batch=batch, batches=batches, older=older
        ) as path:
            rows.write.parquet(path)
        written = self._recent().latest()
        self._last_written = written.number
        return _get_segments(written)

    def _combined(self, parts: Sequence[_Segment]) -> DataFrame:
        paths = [self.folder.path_of(part.version) for part in parts]
        rows = self.folder.read_parquet(paths, self.schema)
        return (self.combine(rows) if len(paths) > 1 else rows).select(
            *self.schema.names
        )


def _get_segments(version: Version | None) -> list[_Segment]:
    if version is None:
        return []
    older = map(_Segment._make, version.notes["older"])
    return [*older, _Segment(version.number, version.notes["batches"])]
