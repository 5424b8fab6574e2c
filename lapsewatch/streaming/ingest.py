"""Streaming ingestion of CSV export lines and change feeds into keyed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from lapsewatch.operators.duplicates import earliest_per_key
from lapsewatch.sources import exports
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.schemas import (
    APP_EVENTS,
    EXPORT_LINES,
    TRANSACTION_FEED,
    TRANSACTIONS,
)
from lapsewatch.sources.tables import BankTables
from lapsewatch.streaming.runtime import (
    AVAILABLE_NOW,
    TriggerConfig,
    StreamJob,
    deduplicate_stream,
)
from lapsewatch.streaming.sink import MicroBatch, UpsertTable, append_only


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest app-event lines as they arrive, keeping the lowest ``line_id`` for each key."""
    outputs = OutputStore(spark, output_dir)
    job = StreamJob(outputs, "ingested_app_events", pace)
    lines = job.source(BankTables(spark, data_dir), EXPORT_LINES)
    validated = exports.validate_lines(lines, [APP_EVENTS])
    event_schema = exports.get_loaded_rows(validated, APP_EVENTS).schema
    events = UpsertTable(
        outputs.table_folder(job.name), event_schema, _deduplicate_events
    )
    rejected_schema = exports.get_rejected_lines(validated).schema
    quarantine = UpsertTable(
        outputs.table_folder("ingest_quarantine"), rejected_schema, append_only
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        quarantine.write_batch(exports.get_rejected_lines(batch_df), batch)
        events.write_batch(
            _deduplicate_events(exports.get_loaded_rows(batch_df, APP_EVENTS)), batch
        )

    job.run(validated, write_batch)
    return events.read()


def stream_transaction_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each transaction's latest version from a feed with duplicate and out-of-order rows."""
    outputs = OutputStore(spark, output_dir)
    job = StreamJob(outputs, "changed_transactions", pace)
    feed = job.source(BankTables(spark, data_dir), TRANSACTION_FEED)
    new_changes = deduplicate_stream(
        feed.select(*TRANSACTIONS.columns, "change_id"), ["change_id"]
    )
    changes = new_changes.withColumn("versions", lit(1).cast("long"))
    table = UpsertTable(
        outputs.table_folder(job.name), changes.schema, _get_latest_changes
    )
    job.run(
        changes,
        lambda batch_df, batch: table.write_batch(_get_latest_changes(batch_df), batch),
    )
    return table.read()


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return earliest_per_key(events, [APP_EVENTS.key], "line_id")


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    record = struct(*TRANSACTIONS.columns, "change_id")
    latest = changes.groupBy(TRANSACTIONS.key).agg(
        max_by(record, "change_id").alias("newest"), F.sum("versions").alias("versions")
    )
    return latest.select("newest.*", "versions")
