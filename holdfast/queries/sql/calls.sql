-- Each logged call once. Only a successful call keeps its measurements.
SELECT DISTINCT prediction_id, make_timestamp(epoch_us(logged_at)) AS logged_at, customer_id,
       status, model_version,
       if(status = 'success', churn_probability, NULL) AS probability,
       if(status = 'success', latency_ms, NULL) AS latency,
       CASE WHEN probability < 0.25 THEN 'low' WHEN probability < 0.5 THEN 'medium'
            WHEN probability < 0.75 THEN 'high' ELSE 'critical' END AS risk_tier
FROM prediction_log
