WITH swept AS (
    SELECT run_id, eval_set, threshold_pct,
           count(*) FILTER (score >= threshold_pct / 100e0) AS flagged,
           count(*) FILTER (score >= threshold_pct / 100e0 AND churned = 1) AS hits,
           coalesce(hits / nullif(flagged, 0), 0) AS churn_precision,
           coalesce(hits / nullif(sum(churned), 0), 0) AS churn_recall,
           coalesce(2 * hits / nullif(flagged + sum(churned), 0), 0) AS churn_f1
    FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_pct FROM {{usable_scores}})
    GROUP BY run_id, eval_set, threshold_pct
)
SELECT *, row_number() OVER (
    PARTITION BY run_id, eval_set ORDER BY churn_f1 DESC, threshold_pct) = 1 AS is_best
FROM swept
