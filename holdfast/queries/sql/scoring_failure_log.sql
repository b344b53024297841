WITH examples AS MATERIALIZED {{request_examples}},
     scored AS (SELECT id AS request_id, probability FROM {{predictions}})
SELECT request_id, batch_id,
       CASE WHEN total_charges IS NULL THEN 'invalid' WHEN total_charges = 0 THEN 'error'
            ELSE 'success' END AS status,
       customer_id, (SELECT model_version FROM {{production_model}}) AS model_version,
       if(status = 'success', probability, NULL) AS churn_probability,
       if(status = 'error', 'ZeroDivisionError: Failure drill: total_charges is 0', NULL)
           AS error_text
FROM scoring_requests
LEFT JOIN {{serving_features}} USING (request_id)
LEFT JOIN scored USING (request_id)
