"""Support ticket, complaint and satisfaction features."""

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import HISTORY, last_days
from lapsewatch.operators.measures import count, days_since, mean, min_value

COMPLAINT = "ticket_type = 'complaint'"

MEASURES = {
    **{f"tickets_count_{n}d": count(last_days(n)) for n in (30, 90)},
    "complaints_count_90d": count(last_days(90), COMPLAINT),
    "critical_tickets_count_90d": count(last_days(90), "priority = 'critical'"),
    "open_tickets_count": count(HISTORY, "status = 'open'"),
    "escalated_tickets_count_90d": count(last_days(90), "status = 'escalated'"),
    "avg_satisfaction_score_90d": mean("satisfaction_score", last_days(90)),
    "min_satisfaction_score_90d": min_value("satisfaction_score", last_days(90)),
    "days_since_last_ticket": days_since(HISTORY),
    "days_since_last_complaint": days_since(HISTORY, COMPLAINT),
}


def events(tickets: DataFrame) -> DataFrame:
    """Add the event date column ``day`` from ``ticket_date``."""
    return tickets.selectExpr("*", "ticket_date AS day")
