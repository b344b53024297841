-- By brute force, so only for small tables.
WITH matrix AS MATERIALIZED {{feature_matrix}},
minority AS (
    SELECT * FROM matrix
    WHERE churned = (SELECT (2 * sum(churned) <= count(*))::INTEGER FROM matrix)
), pairs AS (
    SELECT own.event_id, other.event_id AS neighbour_id,
           list_distance(own.features, other.features) AS distance
    FROM minority AS own JOIN minority AS other ON own.event_id <> other.event_id
)
SELECT event_id,
       row_number() OVER (PARTITION BY event_id ORDER BY distance, neighbour_id)::INTEGER
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5
