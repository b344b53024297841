WITH faults AS (SELECT request_id, count(*) AS errors FROM {{request_validation}} GROUP BY ALL)
SELECT request_id, batch_id, if(errors IS NULL, 'success', 'invalid') AS status,
       coalesce(errors, 0)::INTEGER AS error_count, answers.* EXCLUDE (request_id)
FROM scoring_requests
LEFT JOIN faults USING (request_id)
LEFT JOIN {{stream_scoring}} AS answers USING (request_id)
