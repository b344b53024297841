SELECT event_id, customer_id, event_type,
       make_timestamp(epoch_us(event_timestamp)) AS event_timestamp, payload
FROM raw_customer_events
UNION ALL
SELECT * EXCLUDE (msg_partition, msg_offset) FROM {{event_backfill_merge}}
