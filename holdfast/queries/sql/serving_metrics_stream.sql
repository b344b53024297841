SELECT date_trunc('hour', logged_at) AS hour_start, model_version, count(*) AS call_count,
       count(*) FILTER (status = 'success') AS success_count,
       count(*) FILTER (status = 'error') AS error_count,
       count(*) FILTER (status = 'invalid') AS invalid_count,
       count(*) FILTER (probability > 0.7) AS high_risk_count,
       avg(probability) AS mean_probability, avg(latency) AS mean_latency_ms,
       max(latency) AS max_latency_ms
FROM {{calls}}
GROUP BY ALL
