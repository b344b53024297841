WITH then_current AS (
    SELECT request_id, version_no, arg_max(stage, seq) AS stage, arg_max(model_path, seq) AS path
    FROM scoring_requests JOIN stage_log ON changed_at <= received_at
    WHERE model_name = 'retention_model' GROUP BY ALL
), then_serving AS (
    SELECT request_id, max(version_no) AS version_no, arg_max(path, version_no) AS path
    FROM then_current WHERE stage = 'Production' GROUP BY ALL
), examples AS MATERIALIZED (
    SELECT request_id AS id, features, version_no,
           if(path IN (SELECT model_path FROM model_nodes), path, 'local') AS model_path
    FROM {{request_vectors}} LEFT JOIN then_serving USING (request_id)
)
SELECT id AS request_id, version_no, model_path, probability
FROM examples JOIN {{predictions}} USING (id, model_path)
