SELECT batch_id, count(*) AS total,
       count(*) FILTER (request_id NOT IN (SELECT request_id FROM {{request_validation}}))
           AS success_count,
       count(*) FILTER (request_id IN (SELECT request_id FROM {{request_validation}}))
           AS invalid_count
FROM scoring_requests
WHERE batch_id IS NOT NULL
GROUP BY batch_id
