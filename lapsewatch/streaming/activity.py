"""Streaming jobs that maintain aggregates of client activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lapsewatch.columns import CLIENT_COL, KEY_COLUMNS, SNAPSHOT_COL
from lapsewatch.features.app import LOGIN
from lapsewatch.features.support import COMPLAINT
from lapsewatch.features.transactions import FAILED, SUCCESSFUL
from lapsewatch.features.trends import relative_change_sql
from lapsewatch.functions import calendar
from lapsewatch.functions.expressions import to_label
from lapsewatch.operators.periods import Periods
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.schemas import APP_EVENTS, TICKETS, TRANSACTIONS
from lapsewatch.sources.tables import BankTables
from lapsewatch.streaming.runtime import AVAILABLE_NOW, TriggerConfig, StreamJob

LOGIN_WINDOWS = {
    **{f"app_login_count_{n}d": calendar.last_days(n) for n in (30, 60, 90)},
    "app_login_prev30": calendar.previous_days(30),
}


def stream_daily_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily transaction volumes and failure counts per channel."""
    job = StreamJob(OutputStore(spark, output_dir), "daily_transactions", pace)
    transactions_df = job.source(BankTables(spark, data_dir), TRANSACTIONS)
    daily_df = transactions_df.groupBy(
        "transaction_date", to_label("channel").alias("channel")
    ).agg(
        count("*").alias("txn_count"),
        expr(f"count_if({SUCCESSFUL}) AS successful_count"),
        expr(f"count_if({FAILED}) AS failed_count"),
        expr(
            f"coalesce(sum(amount) FILTER (WHERE {SUCCESSFUL}), 0) AS successful_amount"
        ),
        expr(f"count_if({SUCCESSFUL}) / count(*) AS success_rate"),
    )
    return job.keep_current(daily_df, ["transaction_date", "channel"])


def stream_login_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    first_snapshot: date = calendar.FIRST_SNAPSHOT,
    last_snapshot: date = calendar.LAST_SNAPSHOT,
) -> DataFrame:
    """Maintain the feature table's windowed login features from the app event stream."""
    job = StreamJob(OutputStore(spark, output_dir), "login_features", pace)
    events_df = job.source(BankTables(spark, data_dir), APP_EVENTS)
    snapshots = calendar.monthly_snapshots(first_snapshot, last_snapshot)
    periods = Periods(snapshots, LOGIN_WINDOWS.values())
    count_exprs = (
        expr(f"count(*) {periods.only_within(window)} AS {name}")
        for name, window in LOGIN_WINDOWS.items()
    )
    change_sql = relative_change_sql("app_login_count_30d", "app_login_prev30")
    features_df = (
        events_df.filter(expr(LOGIN) & periods.covers("event_date"))
        .withColumn("period", periods.number_of("event_date"))
        .select(CLIENT_COL, "event_date", periods.snapshots_of("period"))
        .groupBy(*KEY_COLUMNS)
        .agg(*count_exprs, F.max("event_date").alias("last_login"))
        .selectExpr(
            *KEY_COLUMNS,
            *LOGIN_WINDOWS,
            f"{change_sql} AS app_login_change_pct_30d",
            f"datediff({SNAPSHOT_COL}, last_login) AS days_since_last_app_login",
        )
    )
    return job.keep_current(features_df, KEY_COLUMNS)


def stream_client_recency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per client with their latest successful transaction, login and complaint."""
    tables = BankTables(spark, data_dir)
    job = StreamJob(OutputStore(spark, output_dir), "client_recency", pace)
    transactions_df, events_df, tickets_df = (
        job.source(tables, table) for table in (TRANSACTIONS, APP_EVENTS, TICKETS)
    )
    payments_df = transactions_df.filter(SUCCESSFUL).selectExpr(
        CLIENT_COL, "struct(transaction_date, transaction_id, amount) AS payment"
    )
    logins_df = events_df.filter(LOGIN).selectExpr(CLIENT_COL, "event_date AS login")
    complaints_df = tickets_df.filter(COMPLAINT).selectExpr(
        CLIENT_COL, "ticket_date AS complaint"
    )
    profiles_df = (
        payments_df.unionByName(logins_df, allowMissingColumns=True)
        .unionByName(complaints_df, allowMissingColumns=True)
        .groupBy(CLIENT_COL)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("payment", "login", "complaint")
            )
        )
        .selectExpr(
            CLIENT_COL,
            "payment.transaction_date AS last_txn_date",
            "payment.amount AS last_txn_amount",
            "login AS last_login_date",
            "complaint AS last_complaint_date",
            "greatest(payment.transaction_date, login) AS last_active_date",
        )
    )
    return job.keep_current(profiles_df, [CLIENT_COL])
