"""Streaming jobs that alert on prolonged inactivity and on complaints from at-risk clients."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, inline, lit, pmod
from pyspark.sql.types import StructType

from lapsewatch.columns import CLIENT_COL, SCORE_COL, SNAPSHOT_COL
from lapsewatch.features.labels import HORIZON_DAYS, activity_days
from lapsewatch.features.support import COMPLAINT
from lapsewatch.functions.scores import OPERATING_THRESHOLD, select_model_score
from lapsewatch.operators.time_joins import as_of_join
from lapsewatch.plans.inputs import load_scores
from lapsewatch.sources import files
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.schemas import (
    APP_EVENTS,
    MODEL_SCORES,
    PRODUCTS,
    TICKETS,
    TRANSACTIONS,
)
from lapsewatch.sources.tables import BankTables
from lapsewatch.streaming.runtime import AVAILABLE_NOW, TriggerConfig, StreamJob
from lapsewatch.streaming.sink import MicroBatch, UpsertTable, append_only

# Observation period: the date range covered by the activity data.
OBSERVED_FROM = date(2023, 1, 1)
OBSERVED_UNTIL = date(2025, 12, 31)

# Scores joined to complaints are hash-partitioned by client ID into this many buckets.
NUM_SCORE_BUCKETS = 64

_BUCKETED_SCORE_SCHEMA = (
    "client_id bigint, snapshot_date date, churn_score double, bucket int"
)
_ALERT_SCHEMA = (
    "ticket_id bigint, client_id bigint, ticket_date date, priority string,"
    " score_date date, churn_score double, alert boolean"
)


def stream_inactivity_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    observed_from: date = OBSERVED_FROM,
    observed_until: date = OBSERVED_UNTIL,
) -> DataFrame:
    """Emit an alert for every inactivity gap of at least 60 days, with the client's return date.

    A client's alerts are stored in one row, so a late event corrects or retracts them by upserting
    that row. The observation period determines the state schema and must not change across restarts.
    """
    tables = BankTables(spark, data_dir)
    job = StreamJob(OutputStore(spark, output_dir), "inactivity_alerts", pace)
    source_dfs = (
        job.source(tables, table) for table in (TRANSACTIONS, APP_EVENTS, PRODUCTS)
    )
    gaps_df = find_inactivity_gaps(
        activity_days(*source_dfs), observed_from, observed_until
    )
    return job.keep_current(gaps_df, [CLIENT_COL]).select(
        CLIENT_COL, inline("silences")
    )


def find_inactivity_gaps(
    activity_df: DataFrame,
    observed_from: date,
    observed_until: date,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return one row per client with an array of inactivity gaps lasting at least ``days`` days.

    Such a gap cannot fall between two activity dates in the same block of ``days + 1`` days, so only
    the first and last activity date of each block are needed. This keeps the state small and
    fixed-size, regardless of the order in which events arrive.
    """
    block_days = days + 1
    blocks = range((observed_until - observed_from).days // block_days + 1)
    block_bounds_sql = ", ".join(
        f"{agg_func}(day) FILTER (WHERE block = {block})"
        for block in blocks
        for agg_func in ("min", "max")
    )
    gaps_sql = f"""transform(days, (day, index) -> struct(
        day AS last_active_date,
        date_add(day, {days}) AS alert_date,
        get(days, index + 1) AS return_date))"""
    is_long_gap = f"gap.alert_date < coalesce(gap.return_date, date_add(DATE '{observed_until}', 1))"
    return (
        activity_df.filter(col("day").between(observed_from, observed_until))
        .withColumn(
            "block", expr(f"datediff(day, DATE '{observed_from}') div {block_days}")
        )
        .groupBy(CLIENT_COL)
        .agg(expr(f"array_compact(array({block_bounds_sql})) AS days"))
        .selectExpr(CLIENT_COL, f"filter({gaps_sql}, gap -> {is_long_gap}) AS silences")
    )


def stream_complaint_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """As-of join complaints to churn scores and flag those scoring at or above ``threshold``."""
    tables = BankTables(spark, data_dir)
    outputs = OutputStore(spark, output_dir)
    job = StreamJob(outputs, "complaint_alerts", pace)
    tickets_df = job.source(tables, TICKETS)
    complaints_df = tickets_df.filter(COMPLAINT).select(
        "ticket_id", CLIENT_COL, "ticket_date", "priority"
    )
    schema = StructType.fromDDL(_ALERT_SCHEMA)
    alerts_table = UpsertTable(outputs.table_folder(job.name), schema, append_only)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        buckets = batch_df.agg(collect_set(_client_bucket())).first()[0]
        scores_df = _load_bucketed_scores(tables, outputs).filter(
            col("bucket").isin(buckets)
        )
        scored_df = as_of_join(
            batch_df, "ticket_date", "ticket_id", scores_df.drop("bucket")
        )
        flagged_df = scored_df.withColumn(
            "alert", coalesce(col(SCORE_COL) >= threshold, lit(False))
        )
        alerts_table.write_batch(
            flagged_df.withColumnRenamed(SNAPSHOT_COL, "score_date"), batch
        )

    job.run(complaints_df, write_batch)
    return alerts_table.read()


def _load_bucketed_scores(tables: BankTables, outputs: OutputStore) -> DataFrame:
    """Load non-null scores partitioned by client bucket, rebuilding only if the source changed."""
    spark = outputs.spark
    folder = outputs.table_folder("scores_by_client")
    source_path = tables.locate(MODEL_SCORES)
    source_fingerprint = [source_path, *files.get_path_fingerprint(spark, source_path)]
    if not folder.exists() or folder.latest().notes["made_from"] != source_fingerprint:
        scores_df = select_model_score(load_scores(tables)).filter(
            col(SCORE_COL).isNotNull()
        )
        bucketed_df = scores_df.withColumn("bucket", _client_bucket()).hint(
            "rebalance", "bucket"
        )
        with folder.new_version(made_from=source_fingerprint) as path:
            bucketed_df.write.partitionBy("bucket").parquet(path)
    return spark.read.schema(_BUCKETED_SCORE_SCHEMA).parquet(folder.latest().path)


def _client_bucket() -> Column:
    return pmod(F.hash(CLIENT_COL), lit(NUM_SCORE_BUCKETS))
