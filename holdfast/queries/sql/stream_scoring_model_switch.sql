WITH promoted_log AS (
    SELECT versions.* REPLACE (stage_after AS stage)
    FROM {{current_versions}} AS versions JOIN {{model_promotion}} USING (model_name, version_no)
), later_model AS (
    WITH stage_log AS (FROM promoted_log) FROM {{production_model}}
), examples AS MATERIALIZED (
    SELECT id, customer_id, features,
           if(received_at < TIMESTAMPTZ '2024-04-23 02:00:00+00',
              model_path, (SELECT model_path FROM later_model)) AS model_path
    FROM {{request_examples}} JOIN scoring_requests ON request_id = id
)
SELECT id AS request_id, customer_id, model_path, churn_probability
FROM examples JOIN {{predictions}} USING (id, model_path)
