-- Every field of every well-formed request, with its value or default and its problem if any.
WITH rules (field_name, kind, upper, fallback) AS (
    VALUES
        ('customer_id', 'string', NULL, NULL),
        ('tenure_months', 'int', 120, NULL),
        ('monthly_charges', 'double', 1000, NULL),
        ('total_charges', 'double', NULL, NULL),
        ('plan_encoded', 'int', 3, NULL),
        ('contract_encoded', 'int', 2, NULL),
        ('payment_encoded', 'int', 3, NULL),
        ('avg_monthly_usage_gb', 'double', NULL, 50),
        ('num_logins_last_30d', 'int', NULL, 10),
        ('num_features_used', 'int', 50, 5),
        ('last_login_days_ago', 'int', 365, 3),
        ('num_support_calls_3m', 'int', 100, 0),
        ('num_complaints_6m', 'int', 50, 0),
        ('avg_support_resolution_hours', 'double', NULL, 24),
        ('num_late_payments', 'int', 50, 0),
        ('nps_score', 'int', 10, 7),
        ('email_open_rate', 'double', 1, 0.4),
        ('referrals_made', 'int', NULL, 0),
        ('billing_issues_flag', 'int', 1, 0)
), sent AS (
    SELECT request_id, rules.*, json_type(body, field_name) AS sent_as, body ->> field_name AS text,
           CASE WHEN sent_as = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(text) AS DOUBLE) END AS number
    FROM (
        SELECT request_id, if(try(json_type(body)) = 'OBJECT', body, NULL) AS body,
               unnest((SELECT list(field_name) FROM rules)) AS field_name
        FROM scoring_requests
    ) JOIN rules USING (field_name)
    WHERE body IS NOT NULL
)
SELECT request_id, field_name, text, coalesce(number, fallback) AS value,
       CASE WHEN sent_as IS NULL THEN if(fallback IS NULL, 'missing', NULL)
            WHEN kind = 'string' THEN
                CASE WHEN sent_as <> 'VARCHAR' THEN 'type' WHEN text = '' THEN 'range' END
            WHEN number IS NULL OR NOT isfinite(number) THEN 'type'
            WHEN kind = 'int' AND number <> trunc(number) THEN 'type'
            WHEN number < 0 OR number > upper THEN 'range'
       END AS problem
FROM sent
