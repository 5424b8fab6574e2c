"""Definitions of client activity and the churn label (no activity in the 60 days after a snapshot)."""

from pyspark.sql import DataFrame

from lapsewatch.columns import CLIENT_COL, TARGET_COL
from lapsewatch.features.app import LOGIN
from lapsewatch.features.products import OPENING
from lapsewatch.features.transactions import SUCCESSFUL
from lapsewatch.functions.calendar import next_days
from lapsewatch.operators.measures import count

HORIZON_DAYS = 60

TRANSACTION_MEASURES = {
    "future_txn_count_60d": count(next_days(HORIZON_DAYS), SUCCESSFUL)
}
APP_MEASURES = {"future_app_login_count_60d": count(next_days(HORIZON_DAYS), LOGIN)}
PRODUCT_MEASURES = {
    "future_product_open_count_60d": count(next_days(HORIZON_DAYS), OPENING)
}

_FUTURE_COUNT_COLUMNS = [*TRANSACTION_MEASURES, *APP_MEASURES, *PRODUCT_MEASURES]
DERIVED = {TARGET_COL: f"int({' + '.join(_FUTURE_COUNT_COLUMNS)} = 0)"}

# These columns use post-snapshot data and would leak the target, so never use them as model inputs.
COLUMNS = [*_FUTURE_COUNT_COLUMNS, TARGET_COL]


def usage_days(transactions_df: DataFrame, app_events_df: DataFrame) -> DataFrame:
    """Return one ``(client_id, day)`` row per successful transaction or login."""
    transaction_days_df = transactions_df.filter(SUCCESSFUL).selectExpr(
        CLIENT_COL, "transaction_date AS day"
    )
    return transaction_days_df.union(
        app_events_df.filter(LOGIN).select(CLIENT_COL, "event_date")
    )


def activity_days(
    transactions_df: DataFrame, app_events_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return one ``(client_id, day)`` row per successful transaction, login or product opening."""
    openings_df = products_df.filter("open_date IS NOT NULL").select(
        CLIENT_COL, "open_date"
    )
    return usage_days(transactions_df, app_events_df).union(openings_df)
