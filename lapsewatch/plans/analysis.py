"""Data quality and churn analysis jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.analysis import churn, mart_quality, sketches, source_audit, survival
from lapsewatch.columns import TARGET_COL
from lapsewatch.features.feature_set import CATEGORICAL_FEATURES, FeatureSet
from lapsewatch.features.labels import usage_days
from lapsewatch.features.mart import (
    ELIGIBILITY_COLUMNS,
    FEATURE_COLUMNS,
    build_client_features,
)
from lapsewatch.functions.splits import DEFAULT_SPLIT, TimeSplit
from lapsewatch.plans.inputs import FROM_SOURCES, Mart, load_activity
from lapsewatch.sources import schemas
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.tables import BankTables


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unknown clients, rows dated before registration and duplicate postings per table."""
    return source_audit.audit_tables(BankTables(spark, data_dir))


def value_repeated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate client-months in the monthly value table."""
    return source_audit.find_duplicate_months(
        BankTables(spark, data_dir).read(schemas.MONTHLY_VALUE)
    )


def mart_quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Run the eight quality checks on the feature table and write them as one report."""
    mart_df = mart.for_many_scans(spark, data_dir, mart_quality.CHECKED_COLUMNS)
    return write_quality_report(mart_df, OutputStore(spark, output_dir))


def write_quality_report(mart: DataFrame, output_store: OutputStore) -> DataFrame:
    """Run the quality checks on a materialized feature table and write the report."""
    report_df = mart_quality.build_quality_report(mart)
    return output_store.write_report(
        "mart_quality_checks", report_df, "check_name", "item"
    )


def eligibility_funnel(
    spark: SparkSession, data_dir: str, mart: Mart = FROM_SOURCES
) -> DataFrame:
    """Count the registered clients eligible for modelling per snapshot, by eligibility criterion."""
    tables = BankTables(spark, data_dir)
    return churn.funnel(
        build_client_features(tables, mart.snapshots(spark), ELIGIBILITY_COLUMNS)
    )


def churn_trend(
    spark: SparkSession, data_dir: str, mart: Mart = FROM_SOURCES
) -> DataFrame:
    """Report the monthly churn rate with newly churned clients, season and campaign pressure."""
    calendar_df = BankTables(spark, data_dir).read(schemas.MACRO_CALENDAR)
    return churn.monthly_churn_trend(
        mart.rows(spark, data_dir, [TARGET_COL]), calendar_df
    )


def churn_by_segment(
    spark: SparkSession, data_dir: str, mart: Mart = FROM_SOURCES
) -> DataFrame:
    """Compare churn rates across the values of every categorical feature."""
    mart_df = mart.rows(spark, data_dir, [*CATEGORICAL_FEATURES, TARGET_COL])
    return churn.by_segment(mart_df, CATEGORICAL_FEATURES)


def churn_survival_curves(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = (
        "customer_segment",
        "value_segment",
        "activity_segment",
    ),
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Compute survival curves for time to first churn, overall and by segment at entry."""
    return survival.survival_curves(
        mart.rows(spark, data_dir, [*dimensions, TARGET_COL]), dimensions
    )


def label_horizon_comparison(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (30, 60, 90),
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Compare churn rates and client reactivation across inactivity horizons."""
    tables = BankTables(spark, data_dir)
    eligible_df = mart.rows(spark, data_dir, columns=[])
    return churn.churn_by_horizon(
        eligible_df, load_activity(tables), mart.snapshots(spark), horizons
    )


def approx_active_clients(
    spark: SparkSession,
    data_dir: str,
    window_days: Sequence[int] = (30, 90, 180),
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Estimate how many distinct clients transacted or logged in before each snapshot."""
    tables = BankTables(spark, data_dir)
    usage_df = usage_days(
        tables.read(schemas.TRANSACTIONS), tables.read(schemas.APP_EVENTS)
    )
    return sketches.active_clients(usage_df, mart.snapshots(spark), window_days)


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    split: TimeSplit = DEFAULT_SPLIT,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Estimate the deciles of every numeric feature per split, in one pass."""
    mart_df = mart.rows(spark, data_dir, FEATURE_COLUMNS)
    return sketches.feature_deciles(
        split.assign(mart_df), "split", FeatureSet.of(mart_df).numeric
    )
