SELECT request_id AS id, customer_id, features,
       (SELECT model_path FROM {{production_model}}) AS model_path
FROM {{request_vectors}}
