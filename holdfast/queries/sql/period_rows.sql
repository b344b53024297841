-- The feature rows of the recent and the baseline period.
WITH features AS MATERIALIZED {{feature_vectors}}
SELECT 'recent' AS period, * FROM features WHERE event_timestamp >= TIMESTAMP '2024-04-23 02:00:00'
UNION ALL
SELECT 'baseline', * FROM features
WHERE event_timestamp BETWEEN TIMESTAMP '2024-03-24 02:00:00' AND TIMESTAMP '2024-04-23 02:00:00'
