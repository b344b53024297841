WITH examples AS MATERIALIZED {{request_examples}},
tree_means AS (
    SELECT sum(leaf_value * cover) / sum(cover) AS mean
    FROM model_nodes SEMI JOIN {{production_model}} USING (model_path)
    WHERE feature = 'leaf' GROUP BY tree_no
)
SELECT id AS request_id, feature, shap_value, (SELECT sum(mean) FROM tree_means) AS base_value
FROM {{contributions}}
