WITH examples AS MATERIALIZED {{request_examples}},
prediction_log AS (
    SELECT request_id AS prediction_id, received_at AS logged_at, NULL AS customer_id,
           if(id IS NULL, 'invalid', 'success') AS status, NULL AS model_version,
           probability AS churn_probability, NULL::DOUBLE AS latency_ms
    FROM scoring_requests LEFT JOIN {{predictions}} ON id = request_id
)
SELECT * FROM {{serving_metrics}} WHERE NOT starts_with(metric, 'latency')
