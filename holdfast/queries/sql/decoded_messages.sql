-- Each distinct message with its envelope, and the reason if it is rejected.
WITH texts AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_value,
           try(decode(msg_value)) AS payload
    FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object FROM texts
), envelopes AS (
    SELECT *, object ->> 'event_id' AS event_id, object ->> 'customer_id' AS customer_id,
           object ->> 'event_type' AS event_type, object ->> 'timestamp' AS sent_time,
           regexp_extract(
               sent_time,
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
               ['clock', 'zone']) AS parts,
           parts['clock'] || coalesce(nullif(parts['zone'], ''), 'Z') AS zoned,
           make_timestamp(epoch_us(try_cast(zoned AS TIMESTAMPTZ))) AS event_timestamp
    FROM objects
)
SELECT * EXCLUDE (object, sent_time, parts, zoned),
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN payload IS NULL THEN 'bad_utf8'
            WHEN object IS NULL THEN 'bad_json'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN customer_id IS NULL OR length(customer_id) > 20 THEN 'bad_customer_id'
            WHEN length(event_type) > 50 THEN 'bad_event_type'
            WHEN sent_time IS NOT NULL AND event_timestamp IS NULL THEN 'bad_timestamp'
       END AS reason
FROM envelopes
