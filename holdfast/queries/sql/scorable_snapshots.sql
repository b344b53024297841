-- The snapshots that pass cleaning but for their label, with every payload field and signal.
WITH inputs AS MATERIALIZED {{snapshot_extract}}
SELECT signals.*, plan_encoded, contract_encoded, payment_encoded,
       coalesce(rolling_avg_logins_30d, 0) AS rolling_avg_logins_30d,
       coalesce(rolling_avg_support_calls, 0) AS rolling_avg_support_calls,
       coalesce(prev_monthly_charges, 0) AS prev_monthly_charges,
       coalesce(charges_change_pct, 0) AS charges_change_pct
FROM {{signals}} AS signals
JOIN {{category_codes}} USING (event_id)
JOIN {{history}} USING (event_id)
WHERE monthly_charges BETWEEN 5 AND 500
  AND tenure_months BETWEEN 0 AND 120 AND num_support_calls_3m BETWEEN 0 AND 50
