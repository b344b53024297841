WITH ingested AS {{event_ingest_stream}},
     feature_rows AS (
         WITH raw_customer_events AS (SELECT *, NULL::TIMESTAMP AS ingested_at FROM ingested)
         SELECT * FROM {{scorable_snapshots}}
         QUALIFY row_number() OVER (
             PARTITION BY customer_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1),
     examples AS MATERIALIZED (
         SELECT event_id AS id, *, (SELECT model_path FROM {{production_model}}) AS model_path
         FROM {{vectors}})
SELECT customer_id, event_id, event_timestamp, rolling_avg_logins_30d, rolling_avg_support_calls,
       prev_monthly_charges, charges_change_pct, probability, risk_tier,
       (SELECT model_version FROM {{production_model}}) AS model_version
FROM examples JOIN {{predictions}} USING (id)
