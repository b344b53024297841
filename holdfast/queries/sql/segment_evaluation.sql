WITH examples AS MATERIALIZED {{feature_examples}},
ranked AS MATERIALIZED (
    SELECT [dimension, segment] AS part, dimension, segment, churned, margin AS score, probability,
           predicted_churn::INTEGER AS flagged
    FROM {{segment_rows}} JOIN {{predictions}} ON id = event_id
)
SELECT dimension, segment, count(*) AS row_count, avg(churned) AS churn_rate,
       avg(probability) AS mean_probability, auc,
       coalesce(sum(flagged * churned) / nullif(sum(flagged), 0), 0) AS churn_precision,
       coalesce(sum(flagged * churned) / nullif(sum(churned), 0), 0) AS churn_recall
FROM ranked JOIN {{rank_sum_auc}} USING (part)
GROUP BY ALL
