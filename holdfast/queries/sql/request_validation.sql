SELECT request_id, field_name, problem FROM {{request_fields}} WHERE problem IS NOT NULL
UNION ALL
SELECT request_id, 'body', 'malformed'
FROM scoring_requests WHERE try(json_type(body)) IS DISTINCT FROM 'OBJECT'
