WITH scored AS (SELECT model_version AS series, * FROM {{calls}} WHERE probability IS NOT NULL),
wanted AS (SELECT DISTINCT series FROM scored),
periods AS (
    SELECT *, 'recent' AS period FROM scored WHERE logged_at >= TIMESTAMP '2024-04-23 02:00:00'
    UNION ALL
    SELECT *, 'baseline' FROM scored
    WHERE logged_at BETWEEN TIMESTAMP '2024-03-24 02:00:00' AND TIMESTAMP '2024-04-23 02:00:00'
), shares AS (
    SELECT series, period, bin_no, count(*) AS period_rows,
           avg((probability <= (bin_no + 1) / 10e0
                AND (probability > bin_no / 10e0 OR bin_no = 0))::INTEGER) AS share
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM periods) GROUP BY ALL
)
SELECT series AS model_version, * EXCLUDE (series) FROM {{stability}}
