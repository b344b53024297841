WITH stored_rows AS MATERIALIZED {{feature_examples}},
stored AS (
    WITH examples AS (FROM stored_rows) FROM {{predictions}}
), serving AS (
    WITH examples AS MATERIALIZED (
        SELECT id, model_path,
               features[1:28] || [coalesce(num_logins_last_30d, 0), num_support_calls_3m,
                                  monthly_charges, 0] AS features
        FROM stored_rows
    )
    FROM {{predictions}}
)
SELECT stored.risk_tier AS stored_tier, serving.risk_tier AS serving_tier, count(*) AS row_count,
       avg(serving.probability - stored.probability) AS mean_shift,
       max(abs(serving.probability - stored.probability)) AS max_abs_shift
FROM stored JOIN serving USING (id)
GROUP BY ALL
