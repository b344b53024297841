WITH examples AS MATERIALIZED {{feature_examples}}
SELECT event_id, customer_id, event_timestamp, churn_probability, predicted_churn, risk_tier,
       (SELECT model_version FROM {{production_model}}) AS model_version
FROM examples JOIN {{predictions}} USING (id)
