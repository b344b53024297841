SELECT run_id, count(*)::INTEGER AS fold_count,
       avg(auc) AS cv_auc_mean, stddev_pop(auc) AS cv_auc_std,
       avg(class_f1) AS cv_f1_mean, stddev_pop(class_f1) AS cv_f1_std
FROM {{roc_auc}} JOIN {{class_metrics}} USING (run_id, eval_set)
WHERE class_label = 1 AND starts_with(eval_set, 'fold_')
GROUP BY run_id
