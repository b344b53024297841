WITH earlier_events AS (
    SELECT * FROM raw_customer_events WHERE ingested_at < TIMESTAMPTZ '2024-04-23 02:00:00+00'
), earlier AS (
    WITH raw_customer_events AS (FROM earlier_events) SELECT * FROM {{feature_table}}
)
SELECT later.*,
       CASE WHEN earlier.event_id IS NULL THEN 'inserted'
            WHEN abs(later.rolling_avg_logins_30d - earlier.rolling_avg_logins_30d) > 1e-9
              OR abs(later.rolling_avg_support_calls - earlier.rolling_avg_support_calls) > 1e-9
              OR abs(later.prev_monthly_charges - earlier.prev_monthly_charges) > 1e-9
              OR abs(later.charges_change_pct - earlier.charges_change_pct) > 1e-9 THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM {{feature_table}} AS later LEFT JOIN earlier ON earlier.event_id = later.event_id
