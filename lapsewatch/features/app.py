"""App usage features."""

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import last_days
from lapsewatch.operators.measures import active_days, count, days_since, distinct_count

LOGIN = "event_type = 'login'"

# Non-login event types, split by whether they have a dedicated count feature.
COUNTED_EVENT_TYPES = (
    "transfer_created",
    "payment_created",
    "balance_view",
    "support_chat_opened",
    "loan_offer_view",
)
UNCOUNTED_EVENT_TYPES = ("transaction_history_view", "deposit_view", "card_limit_view")
KNOWN_EVENT_TYPES = ("login", *COUNTED_EVENT_TYPES, *UNCOUNTED_EVENT_TYPES)

MEASURES = {
    **{
        f"app_login_count_{days}d": count(last_days(days), LOGIN)
        for days in (30, 60, 90)
    },
    **{f"app_events_count_{days}d": count(last_days(days)) for days in (30, 90)},
    "unique_app_event_types_90d": distinct_count(
        "event_type", last_days(90), KNOWN_EVENT_TYPES
    ),
    "active_app_days_90d": active_days(last_days(90)),
    "days_since_last_app_login": days_since(last_days(90), LOGIN),
    "days_since_last_app_event": days_since(last_days(90)),
    **{
        f"{event_type}_count_90d": count(last_days(90), f"event_type = '{event_type}'")
        for event_type in COUNTED_EVENT_TYPES
    },
}


def events(app_events: DataFrame) -> DataFrame:
    """Add a ``day`` column containing the event date."""
    return app_events.selectExpr("*", "event_date AS day")
