WITH fates AS (
    SELECT msg_partition, msg_offset,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN event_id IN (SELECT event_id FROM raw_customer_events) THEN 'already_stored'
                WHEN row_number() OVER (
                    PARTITION BY event_id, reason ORDER BY msg_partition, msg_offset) > 1
                    THEN 'repeated'
                ELSE 'inserted' END AS fate
    FROM {{decoded_messages}}
), delivered AS (
    SELECT msg_partition, count(*) AS deliveries FROM topic_messages GROUP BY ALL
)
SELECT msg_partition, deliveries, count(*) AS messages, max(msg_offset) AS last_offset,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM fates JOIN delivered USING (msg_partition)
GROUP BY ALL
