WITH fields (field_name, kind, known) AS (
    VALUES
        ('age_group', 'string', NULL),
        ('region', 'string', NULL),
        ('plan', 'string', ['Basic', 'Standard', 'Premium', 'Enterprise']),
        ('contract_type', 'string', ['monthly', 'annual', 'biennial']),
        ('payment_method', 'string', ['credit_card', 'bank_transfer', 'paypal', 'direct_debit']),
        ('tenure_months', 'int', NULL),
        ('monthly_charges', 'double', NULL),
        ('total_charges', 'double', NULL),
        ('avg_monthly_usage_gb', 'double', NULL),
        ('num_logins_last_30d', 'int', NULL),
        ('num_features_used', 'int', NULL),
        ('last_login_days_ago', 'int', NULL),
        ('num_support_calls_3m', 'int', NULL),
        ('num_complaints_6m', 'int', NULL),
        ('avg_support_resolution_hours', 'double', NULL),
        ('num_late_payments', 'int', NULL),
        ('billing_issues_flag', 'int', NULL),
        ('nps_score', 'int', NULL),
        ('email_open_rate', 'double', NULL),
        ('referrals_made', 'int', NULL),
        ('churned', 'int', NULL)
), findings AS (
    SELECT field_name,
           CASE WHEN text IS NULL THEN 'null'
                WHEN kind = 'int' AND whole IS NULL THEN 'unreadable'
                WHEN kind = 'double' AND fractional IS NULL THEN 'unreadable'
                WHEN NOT list_contains(known, text) THEN 'unknown'
                ELSE 'good' END AS finding
    FROM {{payload_members}} JOIN fields USING (field_name)
)
SELECT field_name,
       (SELECT count(*) FROM raw_customer_events) - count(finding) AS absent_count,
       count(*) FILTER (finding = 'null') AS null_count,
       count(*) FILTER (finding = 'unreadable') AS unreadable_count,
       count(*) FILTER (finding = 'unknown') AS unknown_count,
       count(*) FILTER (finding = 'good') AS good_count
FROM fields LEFT JOIN findings USING (field_name)
GROUP BY field_name
