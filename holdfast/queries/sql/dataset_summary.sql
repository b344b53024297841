SELECT (SELECT count(*) FROM raw_customer_events) AS raw_rows, count(*) AS stored_rows,
       36 AS column_count, avg((churned = 1)::INTEGER) AS churn_rate
FROM {{feature_table}}
