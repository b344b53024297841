WITH requests AS MATERIALIZED (
    SELECT vectors.*, make_timestamp(epoch_us(received_at)) AS received_at
    FROM {{request_vectors}} AS vectors JOIN scoring_requests USING (request_id)
), past AS (
    SELECT request_id, snapshots.*,
           date_trunc('second', event_timestamp)
               >= date_trunc('second', received_at) - INTERVAL 2592000 SECOND AS in_frame
    FROM requests JOIN {{snapshot_extract}} AS snapshots USING (customer_id)
    WHERE event_timestamp <= received_at
), means AS (
    SELECT request_id, avg(num_logins_last_30d) AS logins, avg(num_support_calls_3m) AS calls
    FROM (FROM past WHERE in_frame UNION ALL BY NAME FROM requests) GROUP BY ALL
), latest AS (
    SELECT request_id, monthly_charges AS previous FROM past
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY event_timestamp DESC, event_id DESC) = 1
), examples AS MATERIALIZED (
    SELECT request_id AS id, (SELECT model_path FROM {{production_model}}) AS model_path,
           features[1:28] || [logins, calls, coalesce(previous, 0),
               coalesce((monthly_charges - previous) / nullif(previous + 1, 0), 0)] AS features
    FROM requests JOIN means USING (request_id) LEFT JOIN latest USING (request_id)
)
SELECT id AS request_id, features[29] AS rolling_avg_logins_30d,
       features[30] AS rolling_avg_support_calls, features[31] AS prev_monthly_charges,
       features[32] AS charges_change_pct, probability
FROM examples JOIN {{predictions}} USING (id)
