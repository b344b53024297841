-- Each labelled feature row once per dimension.
SELECT event_id, customer_id, churned, monthly_charges,
       unnest(['all', 'age_group', 'region', 'plan', 'contract_type', 'payment_method',
               'nps_group', 'tenure_bucket']) AS dimension,
       coalesce(unnest(['all', age_group, region, plan, contract_type, payment_method,
                        nps_group, tenure_bucket]), 'unknown') AS segment
FROM {{clean_snapshots}}
WHERE churned IN (0, 1)
