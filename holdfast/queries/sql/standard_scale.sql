WITH cells AS (
    SELECT event_id, churned, unnest(features) AS value, generate_subscripts(features, 1) AS place
    FROM {{feature_matrix}}
), statistics AS (
    SELECT place, avg(value) AS mean, stddev_pop(value) AS deviation,
           min(value) < max(value) AS varies
    FROM cells GROUP BY place
)
SELECT event_id, list(if(varies, (value - mean) / deviation, 0) ORDER BY place) AS scaled, churned
FROM cells JOIN statistics USING (place)
GROUP BY event_id, churned
