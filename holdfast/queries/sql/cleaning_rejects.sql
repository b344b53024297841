SELECT event_id, customer_id,
       CASE WHEN churned IS NULL THEN 'no_label'
            WHEN tenure_months IS NULL THEN 'no_tenure'
            WHEN monthly_charges IS NULL THEN 'no_charges'
            WHEN monthly_charges NOT BETWEEN 5 AND 500 THEN 'charges_range'
            WHEN tenure_months NOT BETWEEN 0 AND 120 THEN 'tenure_range'
            WHEN coalesce(num_support_calls_3m, -1) NOT BETWEEN 0 AND 50 THEN 'calls_range'
       END AS reason
FROM {{snapshot_extract}}
WHERE reason IS NOT NULL
