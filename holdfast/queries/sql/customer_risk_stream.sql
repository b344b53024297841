SELECT customer_id, prediction_id, logged_at, model_version,
       probability AS churn_probability, risk_tier
FROM {{calls}}
WHERE customer_id IS NOT NULL AND probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, prediction_id DESC) = 1
