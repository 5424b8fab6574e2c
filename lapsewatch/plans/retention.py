"""Jobs for customer segmentation, retention actions and A/B testing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from lapsewatch.columns import KEY_COLUMNS, SCORE_COL, TARGET_COL
from lapsewatch.functions.scores import select_model_score
from lapsewatch.plans.inputs import (
    FROM_SOURCES,
    Mart,
    load_labelled_predictions,
    list_scored_snapshots,
    load_scores,
)
from lapsewatch.retention import experiment, outreach, risk, segmentation
from lapsewatch.session import materialize, run_concurrently, create_small_dataframe
from lapsewatch.sources import schemas
from lapsewatch.sources.outputs import OutputStore
from lapsewatch.sources.tables import BankTables

SEGMENT_TABLE = "customer_segments"
ACTION_REPORT = "business_actions_report"


def risk_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored client-months and bucket them into five equal-sized risk segments."""
    return risk.with_risk_segments(
        select_model_score(load_scores(BankTables(spark, data_dir)))
    )


def approx_risk_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign risk segments from four approximate score cutoffs, and save the cutoffs for reuse."""
    scores = select_model_score(load_scores(BankTables(spark, data_dir)))
    scored = materialize(scores.filter(col(SCORE_COL).isNotNull()))
    cutoffs = risk.compute_approx_cutoffs(scored)
    cutoff_rows = list(zip(risk.RISK_SEGMENTS, cutoffs))
    report = create_small_dataframe(
        spark, cutoff_rows, "risk_segment string, upper_cutoff double"
    )
    OutputStore(spark, output_dir).write_report(
        "risk_cutoffs", report, risk.risk_segment_sort_order()
    )
    return risk.with_segments_by_cutoff(scored, cutoffs)


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month client transitions between risk segments."""
    return risk.compute_segment_migration(risk_quintiles(spark, data_dir))


def customer_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    preferred_model: str | None = None,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Assign a risk segment, business segment and retention action to each scored client-month."""
    tables = BankTables(spark, data_dir)
    segments = _segments(
        tables, mart, segmentation.DESCRIPTIVE_COLUMNS, preferred_model
    )
    return write_segmentation(segments, OutputStore(spark, output_dir))


def write_segmentation(segments: DataFrame, outputs: OutputStore) -> DataFrame:
    """Write the customer-level segment table, then the risk and action reports based on it."""
    stored_segments = outputs.write_table(SEGMENT_TABLE, segments)
    run_concurrently(
        outputs.spark,
        lambda: _write_risk_report(stored_segments, outputs),
        lambda: _write_action_report(stored_segments, outputs),
    )
    return stored_segments


def risk_segment_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Profile the five risk segments by churn, score, income, value, activity and complaints."""
    segments = _segments(BankTables(spark, data_dir), mart)
    return _write_risk_report(segments, OutputStore(spark, output_dir))


def business_actions_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Report the audience size, churn rate and average value for each retention action."""
    segments = _segments(BankTables(spark, data_dir), mart)
    return _write_action_report(segments, OutputStore(spark, output_dir))


def ab_test_design(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Write the business action report and derive the experiment plan from it."""
    outputs = OutputStore(spark, output_dir)
    business_actions_report(spark, data_dir, outputs.path, mart)
    return write_experiment_plan(outputs)


def write_experiment_plan(outputs: OutputStore) -> DataFrame:
    """Build and write the experiment plan from the business action report in ``outputs``."""
    if not outputs.report_folder(ACTION_REPORT).exists():
        raise FileNotFoundError(
            f"No {ACTION_REPORT} in {outputs.path}; run segmentation first"
        )
    plan = experiment.design_experiment(outputs.read_report(ACTION_REPORT))
    return outputs.write_report("ab_test_design", plan)


def ab_baseline_metrics(
    spark: SparkSession, data_dir: str, mart: Mart = FROM_SOURCES
) -> DataFrame:
    """Compute the experiment metrics on historical data as a baseline for the A/B test."""
    tables = BankTables(spark, data_dir)
    return experiment.compute_baseline_metrics(
        _segments(tables, mart), list_scored_snapshots(tables), tables
    )


def ab_detectable_uplift(
    spark: SparkSession,
    data_dir: str,
    significance: float = 0.05,
    power: float = 0.8,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Compute the minimum detectable effect on retention for each actionable segment."""
    segments = _segments(BankTables(spark, data_dir), mart)
    return experiment.compute_minimum_detectable_effect(segments, significance, power)


def ab_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = experiment.DEFAULT_SEED,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Assign each actionable client to control or treatment, stratified by their segments."""
    assignments = experiment.assign_arms(
        _segments(BankTables(spark, data_dir), mart), seed, kept=[]
    )
    return OutputStore(spark, output_dir).write_table("ab_assignment", assignments)


def ab_balance_check(
    spark: SparkSession,
    data_dir: str,
    seed: int = experiment.DEFAULT_SEED,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Check before launch that the arms are balanced on score, value and activity covariates."""
    segments = _segments(BankTables(spark, data_dir), mart)
    assignments = experiment.assign_arms(segments, seed, kept=experiment.COVARIATES)
    return experiment.compute_covariate_balance(assignments, experiment.COVARIATES)


def ab_readout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = experiment.DEFAULT_SEED,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """Compare 60-day retention in treatment and control, per business segment."""
    outputs = OutputStore(spark, output_dir)
    assignments = experiment.assign_arms(
        _segments(BankTables(spark, data_dir), mart), seed
    )
    outputs.write_table("ab_assignment", assignments.drop(TARGET_COL))
    return outputs.write_report(
        "ab_readout",
        experiment.compute_experiment_readout(assignments),
        "business_segment",
    )


def retention_call_list(
    spark: SparkSession,
    data_dir: str,
    calls_per_region: int = 10,
    mart: Mart = FROM_SOURCES,
) -> DataFrame:
    """List the top high-value, at-risk clients per region and month, ranked by value at risk."""
    features = mart.rows(spark, data_dir, outreach.CALL_LIST_COLUMNS)
    return outreach.build_call_list(
        risk_quintiles(spark, data_dir), features, calls_per_region
    )


def retention_contact_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn in each risk segment by the response to earlier retention messages."""
    tables = BankTables(spark, data_dir)
    scored = select_model_score(load_labelled_predictions(tables)).select(
        *KEY_COLUMNS, TARGET_COL, SCORE_COL
    )
    segments = risk.with_risk_segments(scored)
    contacts = tables.read(schemas.CONTACTS)
    return outreach.compute_contact_outcomes(
        segments, list_scored_snapshots(tables), contacts
    )


def _segments(
    tables: BankTables,
    mart: Mart,
    mart_columns: Sequence[str] = segmentation.REQUIRED_COLUMNS,
    preferred_model: str | None = None,
) -> DataFrame:
    predictions, features = mart.beside_predictions(tables, mart_columns)
    return segmentation.segment_customers(predictions, features, preferred_model)


def _write_risk_report(segments: DataFrame, outputs: OutputStore) -> DataFrame:
    report = segmentation.build_risk_profile(segments)
    return outputs.write_report(
        "risk_segment_report", report, risk.risk_segment_sort_order()
    )


def _write_action_report(segments: DataFrame, outputs: OutputStore) -> DataFrame:
    sort_order = [desc("actual_churn_rate"), desc("customers")]
    return outputs.write_report(
        ACTION_REPORT, segmentation.build_action_profile(segments), *sort_order
    )
