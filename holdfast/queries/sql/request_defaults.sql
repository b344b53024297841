SELECT request_id,
       max(text) FILTER (field_name = 'customer_id') AS customer_id,
       max(value) FILTER (field_name = 'tenure_months') AS tenure_months,
       max(value) FILTER (field_name = 'monthly_charges') AS monthly_charges,
       max(value) FILTER (field_name = 'total_charges') AS total_charges,
       max(value) FILTER (field_name = 'plan_encoded') AS plan_encoded,
       max(value) FILTER (field_name = 'contract_encoded') AS contract_encoded,
       max(value) FILTER (field_name = 'payment_encoded') AS payment_encoded,
       max(value) FILTER (field_name = 'avg_monthly_usage_gb') AS avg_monthly_usage_gb,
       max(value) FILTER (field_name = 'num_logins_last_30d') AS num_logins_last_30d,
       max(value) FILTER (field_name = 'num_features_used') AS num_features_used,
       max(value) FILTER (field_name = 'last_login_days_ago') AS last_login_days_ago,
       max(value) FILTER (field_name = 'num_support_calls_3m') AS num_support_calls_3m,
       max(value) FILTER (field_name = 'num_complaints_6m') AS num_complaints_6m,
       max(value) FILTER (field_name = 'avg_support_resolution_hours')
           AS avg_support_resolution_hours,
       max(value) FILTER (field_name = 'num_late_payments') AS num_late_payments,
       max(value) FILTER (field_name = 'nps_score') AS nps_score,
       max(value) FILTER (field_name = 'email_open_rate') AS email_open_rate,
       max(value) FILTER (field_name = 'referrals_made') AS referrals_made,
       max(value) FILTER (field_name = 'billing_issues_flag') AS billing_issues_flag
FROM {{request_fields}}
GROUP BY request_id
HAVING count(problem) = 0
