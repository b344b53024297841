-- A relation named `feature_rows`, with its model inputs as a list: as they are, and without nulls.
SELECT *, [
       tenure_months, monthly_charges, total_charges, avg_monthly_usage_gb, num_logins_last_30d,
       num_features_used, last_login_days_ago, num_support_calls_3m, num_complaints_6m,
       avg_support_resolution_hours, num_late_payments, nps_score, email_open_rate,
       referrals_made, plan_encoded, contract_encoded, payment_encoded, charges_per_tenure,
       total_vs_expected_ratio, logins_per_feature, is_dormant, engagement_score,
       support_distress_score, calls_per_tenure, is_promoter, is_detractor, is_long_tenure,
       risk_composite, rolling_avg_logins_30d, rolling_avg_support_calls, prev_monthly_charges,
       charges_change_pct
       ]::DOUBLE[] AS feature_values,
       list_transform(feature_values, lambda value: coalesce(value, 0)) AS features
FROM feature_rows
