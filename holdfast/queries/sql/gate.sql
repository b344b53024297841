-- One row: the newest version, the one in production, their AUCs and the decision.
SELECT max(version_no) AS new_version,
       coalesce(arg_max_null(auc, version_no), 0) AS new_auc,
       max(version_no) FILTER (stage = 'Production') AS prod_version,
       coalesce(arg_max_null(auc, version_no) FILTER (stage = 'Production'), 0) AS prod_auc,
       if(new_auc >= prod_auc + 0.005e0, 'promote_model', 'skip_promotion') AS decision
FROM {{current_versions}} LEFT JOIN {{logged_aucs}} USING (run_id)
WHERE model_name = 'retention_model'
