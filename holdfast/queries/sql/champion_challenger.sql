WITH examples AS MATERIALIZED (
    SELECT event_id AS id, features, churned,
           unnest((SELECT list(DISTINCT model_path) FROM model_nodes)) AS model_path
    FROM {{feature_matrix}}
), ranked AS MATERIALIZED (
    SELECT model_path AS part, churned, margin AS score, predicted_churn::INTEGER AS flagged
    FROM examples JOIN {{predictions}} USING (id, model_path)
), measured AS (
    SELECT part AS model_path, count(churned) AS row_count, auc,
           coalesce(2 * sum(flagged * churned) / nullif(sum(flagged + churned), 0), 0) AS churn_f1,
           part = (SELECT model_path FROM {{production_model}}) AS is_champion
    FROM (SELECT DISTINCT model_path AS part FROM model_nodes)
    LEFT JOIN ranked USING (part) LEFT JOIN {{rank_sum_auc}} USING (part)
    GROUP BY part, auc
)
SELECT *, if(auc >= max(auc) FILTER (is_champion) OVER () + 0.005e0,
             'promote_model', 'skip_promotion') AS decision
FROM measured
