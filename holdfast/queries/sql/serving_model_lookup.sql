WITH versions AS {{current_versions}},
sizes AS (
    SELECT model_path, count(DISTINCT tree_no) AS tree_count, count(*) AS node_count
    FROM model_nodes GROUP BY ALL
), asked AS (
    SELECT DISTINCT model_name, unnest(['None', 'Staging', 'Production', 'Archived']) AS stage
    FROM stage_log
), highest AS (
    SELECT model_name, stage, max(version_no) AS version_no, arg_max(model_path, version_no) AS path
    FROM asked LEFT JOIN versions USING (model_name, stage) GROUP BY ALL
), resolved AS (
    SELECT model_name, stage, version_no, coalesce(sizes.model_path, 'local') AS model_path,
           if(sizes.model_path IS NULL, 'local', stage) AS model_version
    FROM highest LEFT JOIN sizes ON sizes.model_path = highest.path
)
SELECT * FROM resolved JOIN sizes USING (model_path)
