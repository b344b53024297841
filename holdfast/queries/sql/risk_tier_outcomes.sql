WITH outcomes AS (
    SELECT prediction_id, model_version, risk_tier, probability,
           first(churned ORDER BY event_timestamp, event_id) AS outcome
    FROM {{calls}} AS calls LEFT JOIN {{snapshot_extract}} AS later
      ON later.customer_id = calls.customer_id AND event_timestamp > logged_at AND churned IN (0, 1)
    WHERE calls.customer_id IS NOT NULL AND probability IS NOT NULL
    GROUP BY ALL
)
SELECT model_version, risk_tier, count(*) AS call_count, count(outcome) AS labelled_count,
       avg(probability) FILTER (outcome IS NOT NULL) AS mean_probability, avg(outcome) AS churn_rate
FROM outcomes
GROUP BY ALL
