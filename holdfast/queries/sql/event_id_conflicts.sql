WITH copies AS MATERIALIZED (
    SELECT row_number() OVER () AS copy_no, *
    FROM (
        SELECT event_id, payload, msg_partition, msg_offset
        FROM {{decoded_messages}} WHERE reason IS NULL
        UNION ALL
        SELECT event_id, payload, NULL, NULL FROM raw_customer_events
    )
), typed AS (
    WITH raw_customer_events AS (
        SELECT copy_no AS event_id, payload, NULL AS customer_id,
               NULL::TIMESTAMP AS event_timestamp, NULL::TIMESTAMP AS ingested_at
        FROM copies
    )
    SELECT event_id AS copy_no,
           COLUMNS(* EXCLUDE (event_id, customer_id, event_timestamp, ingested_at))::VARCHAR
    FROM {{snapshot_extract}}
), compared AS (
    SELECT *, first_value(value) OVER arrival AS kept_value,
           if(first_value(msg_offset) OVER arrival IS NULL, 'store', 'topic') AS kept_in
    FROM (FROM typed UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (copy_no)))))
    JOIN copies USING (copy_no)
    WINDOW arrival AS (PARTITION BY event_id, field ORDER BY msg_partition NULLS FIRST, msg_offset)
)
SELECT msg_partition, msg_offset, event_id, kept_in,
       string_agg(field, ',' ORDER BY field) AS changed_fields
FROM compared
WHERE value IS DISTINCT FROM kept_value
GROUP BY ALL
