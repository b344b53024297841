WITH counted AS (
    SELECT run_id, eval_set, class_label,
           count(*) FILTER (churned = class_label AND predicted = 0) AS predicted_0,
           count(*) FILTER (churned = class_label AND predicted = 1) AS predicted_1,
           predicted_0 + predicted_1 AS support,
           count(*) FILTER (churned = class_label AND predicted = class_label) AS hits,
           count(*) FILTER (predicted = class_label) AS flagged
    FROM (SELECT *, (score >= 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class_label
          FROM {{usable_scores}})
    GROUP BY run_id, eval_set, class_label
)
SELECT * EXCLUDE (hits, flagged),
       coalesce(hits / nullif(flagged, 0), 0) AS class_precision,
       coalesce(hits / nullif(support, 0), 0) AS class_recall,
       coalesce(2 * hits / nullif(flagged + support, 0), 0) AS class_f1
FROM counted
