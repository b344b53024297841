WITH ingested AS {{event_ingest_stream}}
FROM (
    WITH raw_customer_events AS (SELECT *, NULL::TIMESTAMP AS ingested_at FROM ingested)
    SELECT * FROM {{feature_table}}
)
