"""Tests that streams match batch results regardless of order, batch boundaries and restarts."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.cli import discover_jobs
from lapsewatch.columns import KEY_COLUMNS, TARGET_COL
from lapsewatch.models.churn_model import LOGISTIC, ChurnModel
from lapsewatch.plain_sql import load_sql
from lapsewatch.plans.inputs import get_mart_table
from lapsewatch.session import create_small_dataframe
from lapsewatch.sources import files
from lapsewatch.streaming import activity, alerts, scoring
from lapsewatch.streaming.runtime import TriggerConfig
from lapsewatch.streaming.sink import (
    MicroBatch,
    UpsertTable,
    append_only,
    upsert_by_key,
)
from tests.building import day, make_ticket, write_tables
from tests.comparing import assert_same_table, run_sql

STREAMED_TABLES = {
    "stream_csv_ingest": ["export_lines"],
    "stream_transaction_upsert": ["transaction_feed"],
    "stream_daily_transactions": ["bank_transactions"],
    "stream_login_features": ["app_events"],
    "stream_client_recency": ["bank_transactions", "app_events", "support_tickets"],
    "stream_inactivity_spells": ["bank_transactions", "app_events", "bank_products"],
    "stream_complaint_alerts": ["support_tickets"],
}


def write_parquet_part(arrow_table, folder: Path, table_name: str, part: int) -> None:
    (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, folder / f"{table_name}.parquet" / f"part-{part}.parquet"
    )


def take_shuffled_third(arrow_table, part: int):
    return arrow_table.take(
        np.random.default_rng(6).permutation(len(arrow_table))[part::3]
    )


def crash_after_next_write(job, monkeypatch) -> None:
    """Run ``job`` and fail it after the sink writes a batch but before the stream commits it."""
    original_write_batch = UpsertTable.write_batch

    def write_then_fail(*args):
        original_write_batch(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "write_batch", write_then_fail)
        job()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, data_dir, outputs, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / "inbox"
    write_parquet_part(
        pq.read_table(f"{data_dir}/model_scores.parquet"), input_dir, "model_scores", 0
    )

    def write_input_part(part):
        for table_name in STREAMED_TABLES[name]:
            arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
            write_parquet_part(
                take_shuffled_third(arrow_table, part), input_dir, table_name, part
            )

    def run_job():
        return discover_jobs()[name](
            spark, str(input_dir), outputs.path, TriggerConfig(files_per_batch=1)
        )

    write_input_part(0)
    crash_after_next_write(run_job, monkeypatch)
    write_input_part(1)
    write_input_part(2)
    assert_same_table(run_job().toArrow(), run_sql(load_sql(name), data_dir))


def test_score_drift_deduplicates_redelivered_rows(
    spark, data_dir, outputs, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    scores = pq.read_table(f"{data_dir}/model_scores.parquet")
    early_mask = [
        snapshot < date(2025, 3, 1) for snapshot in scores["snapshot_date"].to_pylist()
    ]

    def run_job():
        return scoring.stream_score_drift(
            spark, str(input_dir), outputs.path, TriggerConfig(files_per_batch=1)
        )

    write_parquet_part(scores.filter(early_mask), input_dir, "model_scores", 0)
    crash_after_next_write(run_job, monkeypatch)
    write_parquet_part(take_shuffled_third(scores, 0), input_dir, "model_scores", 1)
    write_parquet_part(scores, input_dir, "model_scores", 2)
    assert_same_table(
        run_job().toArrow(), run_sql(load_sql("stream_score_drift"), data_dir)
    )


def test_score_drift_requires_baseline(spark, tmp_path):
    with pytest.raises(ValueError, match="no scores before"):
        scoring.stream_score_drift(spark, write_tables(tmp_path))


def test_streaming_scores_match_batch_after_restart_and_mart_updates(
    spark, mart, outputs, monkeypatch
):
    first_date = date(2024, 12, 1)
    second_date = date(2025, 1, 1)
    columns = [*KEY_COLUMNS, "txn_count_90d", "activity_segment", TARGET_COL]
    features_df = mart.filter(mart.snapshot_date.isin(first_date, second_date)).select(
        columns
    )
    mart_table = get_mart_table(outputs)
    mart_table.replace(
        features_df.filter(features_df.snapshot_date == first_date), [first_date]
    )

    def run_job():
        return scoring.stream_model_scoring(spark, "unused", outputs.path)

    crash_after_next_write(run_job, monkeypatch)
    mart_table.replace_snapshots(features_df, [first_date, second_date])
    model = ChurnModel.load(outputs.model_folder(LOGISTIC))

    def assert_stream_matches_batch():
        streamed_df = run_job()
        batch_df = model.score_and_flag(mart_table.read())
        assert_same_table(
            streamed_df.toArrow(), batch_df.select(streamed_df.columns).toArrow()
        )

    features_df.write.partitionBy("snapshot_date").parquet(
        mart_table.folder.next_path()
    )
    assert_stream_matches_batch()
    subset_df = features_df.filter(
        (features_df.snapshot_date == second_date) & (features_df.txn_count_90d > 5)
    )
    mart_table.replace_snapshots(subset_df, [second_date])
    assert_stream_matches_batch()
    mart_table.replace(subset_df, [second_date])
    assert_stream_matches_batch()


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table bank_transactions"):
        activity.stream_daily_transactions(spark, str(tmp_path / "absent"))


def test_stream_maps_csv_columns_by_header(spark, tmp_path):
    header = "event_type,event_date,client_id,event_id,device_type,session_id"
    (tmp_path / "app_events.csv").write_text(f"{header}\nlogin,2025-09-30,7,1,,\n")
    (row,) = activity.stream_login_features(spark, str(tmp_path)).collect()
    assert (row.client_id, row.days_since_last_app_login) == (7, 1)


def test_complaint_alerts_refresh_score_lookup_only_when_scores_change(
    spark, outputs, tmp_path
):
    input_dir = tmp_path / "inbox"
    for part, score in enumerate([0.1, None, 0.9]):
        scores = [{"client_id": 1, "snapshot_date": day(part), "score_champion": score}]
        tickets = [make_ticket(1, part, ticket_id=part, ticket_type="complaint")]
        staging_dir = write_tables(
            tmp_path / str(part), support_tickets=tickets, model_scores=scores
        )
        for table_name in (
            ["support_tickets", "model_scores"] if score else ["support_tickets"]
        ):
            write_parquet_part(
                pq.read_table(f"{staging_dir}/{table_name}.parquet"),
                input_dir,
                table_name,
                part,
            )
        alerts_df = alerts.stream_complaint_alerts(spark, str(input_dir), outputs.path)
    assert dict(alerts_df.select("ticket_id", "churn_score").collect()) == {
        0: 0.1,
        1: 0.1,
        2: 0.9,
    }
    assert len(list(outputs.table_folder("scores_by_client").history())) == 2


def test_inactivity_gap_requires_more_than_60_days_between_events(spark):
    offsets = [(start, start + gap) for start in range(62) for gap in (0, 60, 121)]
    rows = [(client_id, day(offset)) for client_id, offset in offsets]
    df = create_small_dataframe(spark, rows, "client_id int, day date")
    for start, inactivity_gaps in alerts.find_inactivity_gaps(
        df, day(0), day(200)
    ).collect():
        expected = [(day(start + 60), day(start + 120), day(start + 121))]
        if start + 181 <= 200:
            expected.append((day(start + 121), day(start + 181), None))
        assert list(map(tuple, inactivity_gaps)) == expected


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, outputs):
    def make_batch_df(*rows):
        return create_small_dataframe(spark, rows, "id int, value string")

    table = UpsertTable(
        outputs.table_folder("t"), make_batch_df().schema, upsert_by_key(["id"]), 2
    )
    assert table.read().count() == 0
    table.write_batch(make_batch_df((1, "a"), (2, "a")), MicroBatch("s", 0))
    table.write_batch(make_batch_df((2, None)), MicroBatch("s", 1))
    table.write_batch(make_batch_df((2, "replayed")), MicroBatch("s", 1))
    table.write_batch(make_batch_df((3, "c")), MicroBatch("s", 2))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
    table.write_batch(make_batch_df((1, "d")), MicroBatch("s", 3))
    assert dict(table.read().collect()) == {1: "d", 2: None, 3: "c"}
    assert len(table.live_paths()) == 1
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write_batch(make_batch_df((4, "new")), MicroBatch("restarted", 0))


def test_compacting_recent_batches_does_not_rewrite_older_files(spark, outputs):
    table = UpsertTable(
        outputs.table_folder("t"), spark.range(0).schema, append_only, fan_in=2
    )
    oldest_paths = []
    for batch_id in range(7):
        table.write_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            MicroBatch("s", batch_id),
        )
        oldest_paths.append(table.live_paths()[0])
    assert len(set(oldest_paths[3:])) == 1 and sorted(table.read().collect()) == list(
        zip(range(7))
    )


def test_running_stream_avoids_listing_versions_and_ignores_uncommitted_files(
    spark, outputs, monkeypatch
):
    folder = outputs.table_folder("t")
    table = UpsertTable(folder, spark.range(0).schema, append_only, fan_in=2)
    table.write_batch(spark.range(1), MicroBatch("s", 0))
    spark.range(99, 100).write.parquet(folder.next_path())
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_names", Mock(side_effect=AssertionError))
        for batch_id in (1, 1, 2):
            table.write_batch(
                spark.range(batch_id, batch_id + 1), MicroBatch("s", batch_id)
            )
    assert sorted(table.read().collect()) == list(zip(range(3)))
