"""Jobs that each compute one feature group for all registered clients, regardless of eligibility."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.features import (
    app,
    labels,
    marketing,
    products,
    segments,
    spine,
    support,
    transactions,
    trends,
    value,
)
from lapsewatch.features.mart import build_client_features
from lapsewatch.functions.calendar import monthly_snapshots
from lapsewatch.sources.tables import BankTables


def client_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's age, tenure and static attributes at the start of each month."""
    return _build_monthly_features(spark, data_dir, spine.COLUMNS)


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each client's held, closed and most recently opened products."""
    return _build_monthly_features(spark, data_dir, products.MEASURES)


def transaction_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, sums, sizes, active days and recency of successful transactions."""
    return _build_monthly_features(spark, data_dir, transactions.VOLUME_COLUMNS)


def transaction_mix_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the last 90 days of transactions by success status, type and channel."""
    return _build_monthly_features(spark, data_dir, transactions.MIX_COLUMNS)


def activity_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transactions and logins in the last 30 days with the previous 30 days."""
    return _build_monthly_features(spark, data_dir, trends.COLUMNS)


def app_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app logins, events, event variety and recency over the last 90 days."""
    return _build_monthly_features(spark, data_dir, app.MEASURES)


def support_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support ticket, complaint and satisfaction features."""
    return _build_monthly_features(spark, data_dir, support.MEASURES)


def marketing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute marketing contacts by channel, with open and click metrics."""
    return _build_monthly_features(spark, data_dir, marketing.MEASURES)


def value_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost, net value and balance for prior months, plus the value segment."""
    return _build_monthly_features(spark, data_dir, value.COLUMNS)


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity in the 60 days after each snapshot and derive the churn label from it."""
    return _build_monthly_features(spark, data_dir, labels.COLUMNS)


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client an activity, complaint and digital-engagement segment."""
    return _build_monthly_features(spark, data_dir, segments.DERIVED)


def _build_monthly_features(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    return build_client_features(
        BankTables(spark, data_dir), monthly_snapshots(), list(columns)
    )
