"""Client revenue, cost, net value and balance features over the preceding calendar months."""

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import last_months
from lapsewatch.operators.measures import (
    to_cents,
    money_mean,
    money_sum,
    default_to_zero,
)

MEASURES = {
    **{f"estimated_revenue_{n}m": money_sum("revenue", last_months(n)) for n in (3, 6)},
    "estimated_cost_3m": money_sum("cost", last_months(3)),
    "net_value_3m": money_sum("net", last_months(3)),
    **{
        f"avg_balance_{n}m": default_to_zero(money_mean("balance", last_months(n)))
        for n in (3, 6)
    },
}

# Minimum three-month net value for each segment; anything lower is low_value.
SEGMENT_THRESHOLDS = {"premium_value": 35000, "high_value": 15000, "medium_value": 5000}

_SEGMENT_RULES = [
    f"WHEN net_value_3m >= {threshold} THEN '{segment}'"
    for segment, threshold in SEGMENT_THRESHOLDS.items()
]
DERIVED = {"value_segment": f"CASE {' '.join(_SEGMENT_RULES)} ELSE 'low_value' END"}

COLUMNS = [*MEASURES, *DERIVED]


def events(monthly_values: DataFrame) -> DataFrame:
    """Use ``month`` as the event date ``day`` and convert the amounts to cents."""
    return monthly_values.selectExpr(
        "client_id",
        "month AS day",
        f"{to_cents('estimated_revenue')} AS revenue",
        f"{to_cents('estimated_cost')} AS cost",
        f"{to_cents('net_value')} AS net",
        f"{to_cents('balance_avg')} AS balance",
    )
