SELECT model_name, version_no, run_id, stage AS stage_before,
       CASE version_no WHEN new_version THEN 'Production' WHEN prod_version THEN 'Archived'
            ELSE stage END AS stage_after
FROM {{current_versions}}
LEFT JOIN {{gate}} ON model_name = 'retention_model' AND decision = 'promote_model'
