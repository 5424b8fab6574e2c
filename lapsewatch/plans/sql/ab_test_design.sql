SELECT business_segment, recommended_action, customers AS eligible_customers,
       ceil(customers / 2)::BIGINT AS control_group_size,
       floor(customers / 2)::BIGINT AS treatment_group_size,
       -- The fixed wording of the plan.
       'client_id' AS randomization_unit,
       'business_segment + risk/value profile' AS stratification,
       '60-day retention rate' AS primary_metric,
       'transaction_count_60d, app_login_count_60d, net_value_60d' AS secondary_metrics,
       'complaint_rate, unsubscribe_rate, support_ticket_rate' AS guardrail_metrics
FROM business_actions_report
WHERE business_segment != 'standard_monitoring'
