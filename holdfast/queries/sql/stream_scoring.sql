WITH examples AS MATERIALIZED {{request_examples}},
factors AS (
    SELECT id, string_agg(feature, ',' ORDER BY factor_rank) AS top_factors
    FROM {{contributions}} WHERE factor_rank <= 5 GROUP BY id
)
SELECT id AS request_id, customer_id, churn_probability, predicted_churn, risk_tier, top_factors,
       (SELECT model_version FROM {{production_model}}) AS model_version
FROM examples JOIN {{predictions}} USING (id) JOIN factors USING (id)
