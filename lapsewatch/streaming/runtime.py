"""Streaming query execution and skew-tolerant stream deduplication."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lapsewatch.operators.joins import NUM_SALT_BUCKETS
from lapsewatch.sources import files
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.schemas import TableSchema
from lapsewatch.sources.tables import BankTables
from lapsewatch.streaming.sink import MicroBatch, UpsertTable, upsert_by_key


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate-limit settings for a streaming query.

    By default the query processes all available data and stops. Setting ``every`` to an interval
    such as ``"1 minute"`` keeps it running. ``files_per_batch`` caps the size of a micro-batch.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query, checkpointed under ``name`` in the output folder."""

    outputs: OutputStore
    name: str
    pace: TriggerConfig

    def source(self, tables: BankTables, table: TableSchema) -> DataFrame:
        """Read a table as a stream; raise if it is missing or its path changed since the first run.

        A load or merge rewrites the table as new files, which the stream would double-count.
        """
        spark = self.outputs.spark
        marker_path = f"{self._checkpoint}/source-{table.name}.json"
        path = tables.locate(table)
        if not files.exists(spark, marker_path):
            files.write_json(spark, marker_path, path)
        elif (previous_path := files.read_json(spark, marker_path)) != path:
            raise ValueError(
                f"{self.name} has read {previous_path}; stream {path} into a new folder"
            )
        return tables.stream(table, self.pace.files_per_batch)

    def run(
        self, changes: DataFrame, write_batch: Callable[[DataFrame, MicroBatch], None]
    ) -> None:
        """Pass each micro-batch's new or updated rows to ``write_batch`` until the query ends."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = files.read_json(
                self.outputs.spark, f"{self._checkpoint}/metadata"
            )["id"]
            write_batch(batch_df, MicroBatch(query_id, batch_id))

        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        writer = (
            changes.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", self._checkpoint).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert a stream of changed rows into the table ``name``, and return that table."""
        table = UpsertTable(
            self.outputs.table_folder(self.name), changes.schema, upsert_by_key(keys)
        )
        self.run(changes, table.write_batch)
        return table.read()

    @property
    def _checkpoint(self) -> str:
        return self.outputs.stream_checkpoint(self.name)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    A single ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, so rows are
    first deduplicated with a salt derived from the input partition. Only keys are kept as state.
    """
    salted = stream.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "salt"]).drop("salt").dropDuplicates(list(keys))
    )
