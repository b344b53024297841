SELECT run_id,
       coalesce(arg_max(entry_value, entry_id)
                FILTER (kind = 'metric' AND entry_name = 'test_auc_roc'), 0) AS auc
FROM run_entries
GROUP BY run_id
