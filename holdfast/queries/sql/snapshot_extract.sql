WITH fields AS (
    SELECT event_id,
           max(text) FILTER (field_name = 'age_group') AS age_group,
           max(text) FILTER (field_name = 'region') AS region,
           max(text) FILTER (field_name = 'plan') AS plan,
           max(text) FILTER (field_name = 'contract_type') AS contract_type,
           max(text) FILTER (field_name = 'payment_method') AS payment_method,
           max(whole) FILTER (field_name = 'tenure_months') AS tenure_months,
           max(fractional) FILTER (field_name = 'monthly_charges') AS monthly_charges,
           max(fractional) FILTER (field_name = 'total_charges') AS total_charges,
           max(fractional) FILTER (field_name = 'avg_monthly_usage_gb') AS avg_monthly_usage_gb,
           max(whole) FILTER (field_name = 'num_logins_last_30d') AS num_logins_last_30d,
           max(whole) FILTER (field_name = 'num_features_used') AS num_features_used,
           max(whole) FILTER (field_name = 'last_login_days_ago') AS last_login_days_ago,
           max(whole) FILTER (field_name = 'num_support_calls_3m') AS num_support_calls_3m,
           max(whole) FILTER (field_name = 'num_complaints_6m') AS num_complaints_6m,
           max(fractional) FILTER (field_name = 'avg_support_resolution_hours')
               AS avg_support_resolution_hours,
           max(whole) FILTER (field_name = 'num_late_payments') AS num_late_payments,
           max(whole) FILTER (field_name = 'billing_issues_flag') AS billing_issues_flag,
           max(whole) FILTER (field_name = 'nps_score') AS nps_score,
           max(fractional) FILTER (field_name = 'email_open_rate') AS email_open_rate,
           max(whole) FILTER (field_name = 'referrals_made') AS referrals_made,
           max(whole) FILTER (field_name = 'churned') AS churned
    FROM {{payload_members}}
    GROUP BY event_id
)
SELECT event_id, customer_id,
       make_timestamp(epoch_us(event_timestamp)) AS event_timestamp,
       make_timestamp(epoch_us(ingested_at)) AS ingested_at,
       fields.* EXCLUDE (event_id)
FROM raw_customer_events LEFT JOIN fields USING (event_id)
