WITH examples AS MATERIALIZED {{request_examples}}
SELECT id AS request_id, factor_rank, feature, round(shap_value, 4) AS impact,
       if(shap_value > 0, 'increases_churn_risk', 'decreases_churn_risk') AS direction,
       feature_value
FROM {{contributions}}
WHERE factor_rank <= 5
