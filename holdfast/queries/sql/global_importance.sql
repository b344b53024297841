WITH examples AS MATERIALIZED (SELECT * FROM {{feature_examples}} WHERE churned IN (0, 1))
SELECT feature, coalesce(avg(abs(shap_value)), 0) AS mean_abs_shap,
       row_number() OVER (ORDER BY mean_abs_shap DESC, place)::INTEGER AS importance_rank
FROM {{model_inputs}} LEFT JOIN {{contributions}} USING (feature, place)
GROUP BY feature, place
