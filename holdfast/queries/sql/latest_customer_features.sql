SELECT *, count(*) OVER (PARTITION BY customer_id) AS snapshot_count
FROM {{feature_table}}
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
