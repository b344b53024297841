SELECT coalesce(max(model_path), 'local') AS model_path,
       coalesce(max(model_version), 'local') AS model_version
FROM {{serving_model_lookup}}
WHERE model_name = 'retention_model' AND stage = 'Production'
