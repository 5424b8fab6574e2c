"""Transaction volume and mix features."""

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import last_days
from lapsewatch.operators.measures import (
    active_days,
    to_cents,
    count,
    days_since,
    money_max,
    money_mean,
    money_sum,
    share,
)

SUCCESSFUL = "is_successful = 1"
FAILED = "is_successful = 0"

# Transaction types with a count feature, and channels with a share feature (keyed by prefix).
COUNTED_TRANSACTION_TYPES = (
    "cash_withdrawal",
    "card_purchase",
    "p2p_transfer",
    "utility_payment",
)
SHARE_CHANNELS = {"mobile": "mobile_app", "atm": "atm", "branch": "branch"}

VOLUME_MEASURES = {
    **{f"txn_count_{n}d": count(last_days(n), SUCCESSFUL) for n in (30, 60, 90, 180)},
    **{
        f"txn_sum_{n}d": money_sum("cents", last_days(n), SUCCESSFUL)
        for n in (30, 60, 90, 180)
    },
    **{
        f"txn_avg_amount_{n}d": money_mean("cents", last_days(n), SUCCESSFUL)
        for n in (30, 90)
    },
    "txn_max_amount_90d": money_max("cents", last_days(90), SUCCESSFUL),
}

STATUS_MEASURES = {
    "successful_txn_rate_90d": share(last_days(90), SUCCESSFUL),
    "failed_txn_count_90d": count(last_days(90), FAILED),
}

CADENCE_MEASURES = {
    **{
        f"active_txn_days_{n}d": active_days(last_days(n), SUCCESSFUL) for n in (30, 90)
    },
    "days_since_last_txn": days_since(last_days(180), SUCCESSFUL),
}

MIX_MEASURES = {
    **{
        f"{txn_type}_count_90d": count(
            last_days(90), f"{SUCCESSFUL} AND transaction_type = '{txn_type}'"
        )
        for txn_type in COUNTED_TRANSACTION_TYPES
    },
    **{
        f"{prefix}_txn_share_90d": share(
            last_days(90), f"channel = '{channel}'", among=SUCCESSFUL
        )
        for prefix, channel in SHARE_CHANNELS.items()
    },
}

MEASURES = VOLUME_MEASURES | STATUS_MEASURES | CADENCE_MEASURES | MIX_MEASURES
VOLUME_COLUMNS = [*VOLUME_MEASURES, *CADENCE_MEASURES]
MIX_COLUMNS = [*STATUS_MEASURES, *MIX_MEASURES]


def events(transactions: DataFrame) -> DataFrame:
    """Add the event date column ``day`` and the transaction amount in ``cents``."""
    return transactions.selectExpr(
        "*", "transaction_date AS day", f"{to_cents('amount')} AS cents"
    )
