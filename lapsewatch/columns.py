"""Column names shared by features, models and reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CLIENT_COL = "client_id"
SNAPSHOT_COL = "snapshot_date"
KEY_COLUMNS = [CLIENT_COL, SNAPSHOT_COL]

TARGET_COL = "target_churn_60d"
SCORE_COL = "churn_score"

# Placeholder label for null categories in reports.
MISSING_LABEL = "MISSING"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Fail fast with ``ValueError`` if ``df`` is missing a required column."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise ValueError(
            f"Required columns are missing from {description}: {', '.join(missing_cols)}"
        )
