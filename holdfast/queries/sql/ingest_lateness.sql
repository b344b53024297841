WITH timed AS (
    SELECT make_timestamp(epoch_us(event_timestamp)) AS happened,
           make_timestamp(epoch_us(ingested_at)) AS stored,
           (epoch_us(stored) - epoch_us(happened)) / 1e6 AS delay,
           happened::DATE + INTERVAL 2 HOUR AS same_day,
           if(same_day >= happened, same_day, same_day + INTERVAL 1 DAY) AS next_rebuild
    FROM raw_customer_events
)
SELECT stored::DATE AS ingest_date, count(*) AS event_count,
       count(*) FILTER (happened IS NULL) AS undated_count,
       count(*) FILTER (happened > stored) AS future_count,
       count(*) FILTER (next_rebuild < stored) AS missed_rebuild_count,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM timed
GROUP BY ALL
