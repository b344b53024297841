SELECT event_id AS id, *, (SELECT model_path FROM {{production_model}}) AS model_path
FROM {{feature_vectors}}
