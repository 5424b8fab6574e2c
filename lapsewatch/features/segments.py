"""Rule-based client segments for activity, complaints and digital engagement."""

from lapsewatch.features import trends

# Minimum 90-day event count for an active client, and the relative change below which
# activity counts as a sharp drop.
ACTIVE_COUNT_THRESHOLD = 15
SHARP_DROP_THRESHOLD = -0.5

DISSATISFIED = "complaints_count_90d > 0 OR avg_satisfaction_score_90d <= 2"

_WORST_TREND = (
    "least({txn_count_change_pct_30d}, {app_login_change_pct_30d})".format_map(
        trends.DERIVED
    )
)

DERIVED = {
    "activity_segment": f"""
        CASE WHEN txn_count_90d + app_login_count_90d = 0 THEN 'inactive_recently'
             WHEN {_WORST_TREND} < {SHARP_DROP_THRESHOLD} THEN 'activity_drop'
             WHEN app_login_count_90d >= {ACTIVE_COUNT_THRESHOLD} THEN 'digital_active'
             WHEN txn_count_90d >= {ACTIVE_COUNT_THRESHOLD} THEN 'transaction_active'
             ELSE 'moderate_activity' END""",
    "complaint_segment": f"IF({DISSATISFIED}, 'complaint_risk', 'no_recent_complaints')",
    "digital_segment": f"""
        CASE WHEN digital_adoption_level = 'high' AND app_login_count_90d >= {ACTIVE_COUNT_THRESHOLD}
               THEN 'digital_power_user'
             WHEN digital_adoption_level = 'low' OR app_login_count_90d = 0
               THEN 'low_digital_engagement'
             ELSE 'medium_digital_engagement' END""",
}
