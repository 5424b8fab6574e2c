"""Features for the products a client holds, has closed and most recently opened."""

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import HISTORY
from lapsewatch.operators.measures import (
    count,
    days_since,
    distinct_count,
    has_events,
    total,
)

# Product types with their own has_<type> flag, and all product types the bank offers.
FLAGGED_PRODUCT_TYPES = (
    "debit_card",
    "credit_card",
    "deposit",
    "loan",
    "mobile_app",
    "savings_account",
)
KNOWN_PRODUCT_TYPES = (*FLAGGED_PRODUCT_TYPES, "transfer_service")

OPENING = "is_opening"
CLOSING = "NOT is_opening"

MEASURES = {
    "active_products_count": total("held", HISTORY),
    "closed_products_count": count(HISTORY, CLOSING),
    "product_diversity_score": distinct_count(
        "product_type", HISTORY, KNOWN_PRODUCT_TYPES, weight="held"
    ),
    **{
        f"has_{product_type}": has_events(
            HISTORY, f"product_type = '{product_type}'", weight="held"
        )
        for product_type in FLAGGED_PRODUCT_TYPES
    },
    "days_since_last_product_open": days_since(HISTORY, OPENING),
    "days_since_last_product_close": days_since(HISTORY, CLOSING, day="close_date"),
}

# A snapshot excludes products opened more than this many days after the snapshot date.
LOOKAHEAD_DAYS = 60


def events(products: DataFrame) -> DataFrame:
    """Explode products into open and close events so holdings can be computed as running sums.

    For a product whose current status is active, ``held`` is +1 on the open event and -1 on the
    close event. A product whose close date precedes its open date never counts as held, and its
    close event takes effect only once the open date is within the lookahead window.
    """
    is_held = "status = 'active' AND (close_date IS NULL OR close_date >= open_date)"
    effective_close_date = (
        f"greatest(close_date, date_sub(open_date, {LOOKAHEAD_DAYS + 1}))"
    )
    return (
        products.filter("open_date IS NOT NULL")
        .selectExpr("*", "explode(array(true, false)) AS is_opening")
        .filter("is_opening OR close_date IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(is_opening, open_date, {effective_close_date}) AS day",
            f"IF({is_held}, IF(is_opening, 1, -1), 0) AS held",
        )
    )
