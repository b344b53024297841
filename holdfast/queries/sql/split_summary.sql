WITH classes AS (
    SELECT churned, count(*) AS size, ceil(size / 5) AS test, ceil((size - test) / 4) AS validation
    FROM {{feature_matrix}} GROUP BY churned
), parts AS (
    SELECT churned, unnest(['test', 'validation', 'train']) AS split,
           unnest([test, validation, size - test - validation]) AS part
    FROM classes
)
SELECT split, sum(part)::BIGINT AS row_count, sum(part * churned)::BIGINT AS churned_rows,
       churned_rows / row_count AS churn_rate
FROM parts WHERE part > 0 GROUP BY split
