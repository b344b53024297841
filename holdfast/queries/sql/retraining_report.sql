WITH drift AS MATERIALIZED {{drift_check}}
SELECT '2024-04-30 02:00 UTC' AS report_time, new_auc, prod_auc, decision,
       (SELECT psi FROM drift WHERE feature = 'monthly_charges') AS psi_monthly_charges,
       (SELECT psi FROM drift WHERE feature = 'tenure_months') AS psi_tenure_months,
       (SELECT psi FROM drift WHERE feature = 'num_support_calls_3m') AS psi_num_support_calls_3m,
       (SELECT psi FROM drift WHERE feature = 'nps_score') AS psi_nps_score,
       (SELECT psi FROM drift WHERE feature = 'email_open_rate') AS psi_email_open_rate,
       (SELECT psi FROM drift WHERE feature = 'engagement_score') AS psi_engagement_score
FROM {{gate}}
