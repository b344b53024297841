WITH tested AS (
    SELECT run_id, auc AS test_auc_roc, average_precision AS test_avg_precision,
           class_f1 AS test_f1, class_precision AS test_precision_churn,
           class_recall AS test_recall_churn, 0.5e0 AS test_threshold
    FROM {{roc_auc}} JOIN {{average_precision}} USING (run_id, eval_set)
    JOIN {{class_metrics}} USING (run_id, eval_set)
    WHERE eval_set = 'test' AND class_label = 1
), folded AS (
    SELECT * EXCLUDE (fold_count) FROM {{cv_summary}}
), added AS (
    FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (run_id)) INTO NAME entry_name VALUE entry_value)
    UNION ALL
    FROM (UNPIVOT folded ON COLUMNS(* EXCLUDE (run_id)) INTO NAME entry_name VALUE entry_value)
    UNION ALL
    SELECT run_id, eval_set || '_auc', auc FROM {{roc_auc}}
    WHERE eval_set IN ('logistic_regression', 'random_forest') AND auc IS NOT NULL
)
SELECT run_id, kind, entry_name, last(entry_value ORDER BY entry_id NULLS LAST) AS entry_value
FROM (FROM run_entries UNION ALL BY NAME SELECT *, 'metric' AS kind FROM added)
GROUP BY ALL
