"""The (client, snapshot) spine that all features are joined to."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from lapsewatch.columns import KEY_COLUMNS, SNAPSHOT_COL
from lapsewatch.functions.expressions import nested_literal

ATTRIBUTES = [
    "gender",
    "region",
    "city_type",
    "income_group",
    "employment_type",
    "customer_segment",
    "salary_project_flag",
    "digital_adoption_level",
    "estimated_monthly_income",
]
COLUMNS = ["client_age", "client_tenure_days", *ATTRIBUTES]


def build_client_spine(clients: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Return one row per client and snapshot date after registration, with age and tenure."""
    snapshot_dates = nested_literal(sorted(set(snapshots)), "array<date>")
    age_sql = f"({_date_to_int_sql(SNAPSHOT_COL)} - {_date_to_int_sql('birth_date')}) div 10000"
    return (
        clients.withColumn(SNAPSHOT_COL, explode(snapshot_dates))
        .filter(f"registration_date < {SNAPSHOT_COL}")
        .selectExpr(
            *KEY_COLUMNS,
            f"int({age_sql}) AS client_age",
            f"datediff({SNAPSHOT_COL}, registration_date) AS client_tenure_days",
            *ATTRIBUTES,
        )
    )


def _date_to_int_sql(date_col: str) -> str:
    """Return SQL that encodes a date as a yyyymmdd integer, so each full year adds 10000."""
    return f"(year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col}))"
