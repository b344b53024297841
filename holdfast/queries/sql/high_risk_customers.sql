WITH examples AS MATERIALIZED (
    SELECT * FROM {{feature_examples}} SEMI JOIN {{latest_customer_features}} USING (event_id)
)
SELECT customer_id, event_id, monthly_charges, probability, risk_tier, feature AS top_factor,
       row_number() OVER (ORDER BY margin DESC, customer_id) AS risk_rank
FROM examples JOIN {{predictions}} USING (id) JOIN {{contributions}} USING (id)
WHERE probability > 0.7 AND factor_rank = 1
