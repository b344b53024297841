-- The prediction for each row of `examples (id, model_path, features)`.
SELECT id, model_path, sum(leaf_value ORDER BY tree_no) AS margin,
       1 / (1 + exp(-margin)) AS probability,
       round(probability, 4) AS churn_probability, probability >= 0.5 AS predicted_churn,
       CASE WHEN probability < 0.25 THEN 'low' WHEN probability < 0.5 THEN 'medium'
            WHEN probability < 0.75 THEN 'high' ELSE 'critical' END AS risk_tier
FROM {{reached_leaves}}
GROUP BY id, model_path
