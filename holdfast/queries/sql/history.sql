-- The history features of a relation named `inputs`.
SELECT event_id, customer_id,
       avg(num_logins_last_30d) OVER frame AS rolling_avg_logins_30d,
       avg(num_support_calls_3m) OVER frame AS rolling_avg_support_calls,
       lag(monthly_charges) OVER timeline AS prev_monthly_charges,
       (monthly_charges - prev_monthly_charges) / nullif(prev_monthly_charges + 1, 0)
           AS charges_change_pct
FROM inputs
WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_timestamp NULLS FIRST, event_id),
       frame AS (PARTITION BY customer_id, event_timestamp IS NULL
                 ORDER BY coalesce(epoch(date_trunc('second', event_timestamp))::BIGINT, 0)
                 RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)
