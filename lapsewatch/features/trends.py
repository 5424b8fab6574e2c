"""Trend features comparing transactions and logins in the last 30 days with the previous 30."""

from lapsewatch.features.app import LOGIN
from lapsewatch.features.transactions import SUCCESSFUL
from lapsewatch.functions.calendar import last_days, previous_days
from lapsewatch.operators.measures import count, money_change, money_sum

LAST, PREVIOUS = last_days(30), previous_days(30)

TRANSACTION_MEASURES = {
    "txn_count_last30": count(LAST, SUCCESSFUL),
    "txn_count_prev30": count(PREVIOUS, SUCCESSFUL),
    "txn_sum_last30": money_sum("cents", LAST, SUCCESSFUL),
    "txn_sum_prev30": money_sum("cents", PREVIOUS, SUCCESSFUL),
    "txn_sum_change_30d": money_change("cents", LAST, PREVIOUS, SUCCESSFUL),
}

APP_MEASURES = {
    "app_login_last30": count(LAST, LOGIN),
    "app_login_prev30": count(PREVIOUS, LOGIN),
}


def relative_change_sql(current: str, previous: str, change: str | None = None) -> str:
    """Return SQL for the change relative to ``previous`` if it is positive, else ``current``."""
    change = change or f"({current} - {previous})"
    return f"IF({previous} > 0, {change} / {previous}, double({current}))"


DERIVED = {
    "txn_count_change_30d": "txn_count_last30 - txn_count_prev30",
    "txn_count_change_pct_30d": relative_change_sql(
        "txn_count_last30", "txn_count_prev30"
    ),
    "txn_sum_change_pct_30d": relative_change_sql(
        "txn_sum_last30", "txn_sum_prev30", change="txn_sum_change_30d"
    ),
    "app_login_change_30d": "app_login_last30 - app_login_prev30",
    "app_login_change_pct_30d": relative_change_sql(
        "app_login_last30", "app_login_prev30"
    ),
}

_SUFFIXES = ("last30", "prev30", "change_30d", "change_pct_30d")
TRANSACTION_COLUMNS = [
    f"txn_{metric}_{suffix}" for metric in ("count", "sum") for suffix in _SUFFIXES
]
APP_COLUMNS = [f"app_login_{suffix}" for suffix in _SUFFIXES]
COLUMNS = TRANSACTION_COLUMNS + APP_COLUMNS
