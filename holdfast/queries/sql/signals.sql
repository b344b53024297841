-- The derived signals of a relation named `inputs`.
SELECT *,
       monthly_charges / nullif(tenure_months + 1e0, 0) AS charges_per_tenure,
       total_charges / nullif(monthly_charges * tenure_months + 1, 0) AS total_vs_expected_ratio,
       num_logins_last_30d / nullif(num_features_used + 1e0, 0) AS logins_per_feature,
       (last_login_days_ago > 30)::INTEGER AS is_dormant,
       num_logins_last_30d * 0.4e0 + num_features_used * 0.3e0 + email_open_rate * 10 * 0.3e0
           AS engagement_score,
       try_cast(num_support_calls_3m * 2e0 + num_complaints_6m * 3e0 + billing_issues_flag * 2e0
                + num_late_payments AS INTEGER) AS support_distress_score,
       num_support_calls_3m / nullif(tenure_months + 1e0, 0) AS calls_per_tenure,
       (nps_score >= 9)::INTEGER AS is_promoter,
       (nps_score <= 6)::INTEGER AS is_detractor,
       CASE WHEN nps_score >= 9 THEN 'promoter' WHEN nps_score IN (7, 8) THEN 'passive'
            ELSE 'detractor' END AS nps_group,
       (tenure_months >= 24)::INTEGER AS is_long_tenure,
       CASE WHEN tenure_months < 6 THEN 'new' WHEN tenure_months < 12 THEN 'growing'
            WHEN tenure_months < 24 THEN 'established' ELSE 'loyal' END AS tenure_bucket,
       num_support_calls_3m * 0.25e0 + num_complaints_6m * 0.2e0 + (1 - email_open_rate) * 0.15e0
           + (last_login_days_ago / 90e0) * 0.2e0 + num_late_payments * 0.2e0 AS risk_composite
FROM inputs
