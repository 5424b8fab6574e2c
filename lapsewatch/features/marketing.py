"""Marketing contact and campaign response features."""

from pyspark.sql import DataFrame

from lapsewatch.functions.calendar import HISTORY, last_days
from lapsewatch.operators.measures import count, days_since, mean

RETENTION_CAMPAIGN = "campaign_type = 'retention'"

# Contact channels that have a dedicated count feature.
CHANNELS = ("push", "sms", "email", "call")

MEASURES = {
    **{f"marketing_contacts_{days}d": count(last_days(days)) for days in (30, 90)},
    "retention_contacts_90d": count(last_days(90), RETENTION_CAMPAIGN),
    "campaign_open_rate_90d": mean("opened_flag", last_days(90)),
    "campaign_click_rate_90d": mean("clicked_flag", last_days(90)),
    **{
        f"{channel}_contacts_90d": count(last_days(90), f"channel = '{channel}'")
        for channel in CHANNELS
    },
    "days_since_last_marketing_contact": days_since(HISTORY),
}


def events(contacts: DataFrame) -> DataFrame:
    """Add a ``day`` column containing the contact date."""
    return contacts.selectExpr("*", "contact_date AS day")
