"""A/B testing of retention actions: design, baseline metrics, assignment and readout."""

from collections.abc import Sequence
from datetime import date
from itertools import chain
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, sqrt, struct, xxhash64

from lapsewatch.columns import (
    CLIENT_COL,
    KEY_COLUMNS,
    SCORE_COL,
    SNAPSHOT_COL,
    TARGET_COL,
)
from lapsewatch.features.app import LOGIN
from lapsewatch.features.labels import HORIZON_DAYS
from lapsewatch.features.mart import EVENT_SOURCES
from lapsewatch.features.support import COMPLAINT
from lapsewatch.features.transactions import SUCCESSFUL
from lapsewatch.functions.calendar import months_from, next_days
from lapsewatch.functions.expressions import safe_divide
from lapsewatch.operators.duplicates import latest_per_key
from lapsewatch.operators.measures import count, money_sum, has_events
from lapsewatch.operators.point_in_time import attach_measures
from lapsewatch.operators.ranking import with_row_numbers
from lapsewatch.retention.segmentation import ACTIONABLE_CONDITION
from lapsewatch.session import materialize
from lapsewatch.sources import schemas
from lapsewatch.sources.tables import BankTables

# Constant text columns of the experiment plan, shared by all segments.
PROTOCOL = {
    "randomization_unit": "client_id",
    "stratification": "business_segment + risk/value profile",
    "primary_metric": "60-day retention rate",
    "secondary_metrics": "transaction_count_60d, app_login_count_60d, net_value_60d",
    "guardrail_metrics": "complaint_rate, unsubscribe_rate, support_ticket_rate",
}

STRATA = ["business_segment", "risk_segment", "value_segment"]
ARMS = ("control", "treatment")
DEFAULT_SEED = 42

# Pre-treatment covariates checked for balance between the arms.
COVARIATES = (
    SCORE_COL,
    "estimated_monthly_income",
    "net_value_3m",
    "active_products_count",
    "txn_count_90d",
    "app_login_count_90d",
)

_OUTCOME_WINDOW = next_days(HORIZON_DAYS)

# Post-snapshot outcome metrics, keyed by source table. Net value is recorded per calendar month.
OUTCOME_MEASURES = {
    schemas.TRANSACTIONS.name: {
        "transaction_count_60d": count(_OUTCOME_WINDOW, SUCCESSFUL)
    },
    schemas.APP_EVENTS.name: {"app_login_count_60d": count(_OUTCOME_WINDOW, LOGIN)},
    schemas.MONTHLY_VALUE.name: {"net_value_60d": money_sum("net", months_from(2))},
    schemas.TICKETS.name: {
        "support_ticket_rate": has_events(_OUTCOME_WINDOW),
        "complaint_rate": has_events(_OUTCOME_WINDOW, COMPLAINT),
    },
}


def design_experiment(action_report: DataFrame) -> DataFrame:
    """Plan a 50/50 split of each actionable segment, assigning any remainder to control."""
    return (
        action_report.filter(ACTIONABLE_CONDITION)
        .selectExpr(
            "business_segment",
            "recommended_action",
            "customers AS eligible_customers",
            "(customers + 1) div 2 AS control_group_size",
            "customers div 2 AS treatment_group_size",
        )
        .withColumns({name: lit(text) for name, text in PROTOCOL.items()})
    )


def compute_baseline_metrics(
    segments: DataFrame, snapshots: Sequence[date], tables: BankTables
) -> DataFrame:
    """Compute the experiment metrics per actionable segment on pre-experiment data."""
    spine = segments.filter(ACTIONABLE_CONDITION).select(
        *KEY_COLUMNS, "business_segment", TARGET_COL
    )
    measure_groups = [
        (source.events(tables.read(source.table)), OUTCOME_MEASURES[source.table.name])
        for source in EVENT_SOURCES
        if source.table.name in OUTCOME_MEASURES
    ]
    return (
        attach_measures(spine, snapshots, measure_groups)
        .groupBy("business_segment")
        .agg(
            F.count("*").alias("customers"),
            avg(1 - col(TARGET_COL)).alias("retention_rate_60d"),
            *(avg(name).alias(name) for name in chain(*OUTCOME_MEASURES.values())),
        )
    )


def assign_arms(
    segments: DataFrame, seed: int = DEFAULT_SEED, kept: Sequence[str] = (TARGET_COL,)
) -> DataFrame:
    """Randomly assign half of each stratum to treatment and the rest to control.

    Only clients whose latest row is actionable are eligible. They are ordered by a seeded hash of
    their ID, so the randomisation is independent of their other attributes and of partitioning or
    row order. The ``kept`` columns are passed through.
    """
    latest = latest_per_key(
        segments.select(*KEY_COLUMNS, *STRATA, *kept), [CLIENT_COL], SNAPSHOT_COL
    )
    eligible = materialize(
        latest.filter(ACTIONABLE_CONDITION).withColumn("stratum", struct(*STRATA))
    )
    client_hash = xxhash64(lit(seed).cast("long"), CLIENT_COL)
    ranked = with_row_numbers(eligible, ["stratum"], [client_hash, CLIENT_COL])
    arm_sql = "IF(position <= group_size div 2, 'treatment', 'control')"
    return ranked.selectExpr(*latest.columns, f"{arm_sql} AS arm")


def compute_experiment_readout(assignments: DataFrame) -> DataFrame:
    """Compute retention uplift over control per segment, with a pooled two-proportion z-score."""
    is_retained = f"{TARGET_COL} = 0"
    counts = assignments.groupBy("business_segment").agg(
        *(expr(f"count_if(arm = '{arm}') AS {arm}_size") for arm in ARMS),
        expr(f"count_if({is_retained}) AS retained"),
        *(
            expr(f"count_if(arm = '{arm}' AND {is_retained}) AS {arm}_retained")
            for arm in ARMS
        ),
    )
    control_rate, treatment_rate = (
        safe_divide(f"{arm}_retained", f"{arm}_size") for arm in ARMS
    )
    pooled_rate = expr("retained / (control_size + treatment_size)")
    variance = sum(
        safe_divide(pooled_rate * (1 - pooled_rate), f"{arm}_size") for arm in ARMS
    )
    uplift = treatment_rate - control_rate
    return counts.withColumns(
        {"uplift": uplift, "z_score": safe_divide(uplift, sqrt(variance))}
    )


def compute_covariate_balance(
    assignments: DataFrame, covariates: Sequence[str]
) -> DataFrame:
    """Compute the standardised mean difference between arms per segment and covariate."""
    covariate_columns = (col(name).cast("double") for name in covariates)
    unpivoted = assignments.select(
        "business_segment", "arm", *covariate_columns
    ).unpivot(["business_segment", "arm"], None, "covariate", "value")
    mean_by_arm, variance_by_arm = (
        {arm: expr(f"{agg_func}(value) FILTER (WHERE arm = '{arm}')") for arm in ARMS}
        for agg_func in ("avg", "var_samp")
    )
    pooled_stddev = sqrt(sum(variance_by_arm.values()) / 2)
    standardized_diff = safe_divide(
        mean_by_arm["treatment"] - mean_by_arm["control"], pooled_stddev
    )
    return unpivoted.groupBy("business_segment", "covariate").agg(
        *(mean.alias(f"{arm}_mean") for arm, mean in mean_by_arm.items()),
        standardized_diff.alias("standardized_difference"),
    )


def compute_minimum_detectable_effect(
    segments: DataFrame, significance: float, power: float
) -> DataFrame:
    """Compute the minimum detectable effect on retention per segment for a two-sided test.

    The experiment plan counts client-months, but each client can be randomised only once. The
    baseline retention rate therefore uses all of a segment's rows, while the sample size counts
    only clients whose latest row is in that segment.
    """
    outcomes = materialize(
        segments.select(*KEY_COLUMNS, "business_segment", TARGET_COL)
    )
    baseline_rates = outcomes.groupBy("business_segment").agg(
        (1 - avg(TARGET_COL)).alias("retention_rate")
    )
    latest = latest_per_key(outcomes, [CLIENT_COL], SNAPSHOT_COL).filter(
        ACTIONABLE_CONDITION
    )
    sample_sizes = latest.groupBy("business_segment").agg(F.count("*").alias("clients"))
    outcome_variance = expr("retention_rate * (1 - retention_rate)")
    arm_sizes = (expr("clients div 2"), expr("(clients + 1) div 2"))
    standard_error = sqrt(
        sum(safe_divide(outcome_variance, size) for size in arm_sizes)
    )
    z_multiplier = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(
        power
    )
    segment_stats = sample_sizes.join(baseline_rates, "business_segment")
    return segment_stats.withColumn("detectable_uplift", z_multiplier * standard_error)
