SELECT event_id, customer_id, event_type, event_timestamp, payload, msg_partition, msg_offset
FROM {{decoded_messages}}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_partition, msg_offset) = 1
