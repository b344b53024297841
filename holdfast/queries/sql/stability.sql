-- The PSI for each row of `wanted (series)` from
-- `shares (series, period, bin_no, share, period_rows)`.
WITH paired AS (
    SELECT series, bin_no,
           max(if(share = 0, 0.0001, share)) FILTER (period = 'recent') AS recent,
           max(if(share = 0, 0.0001, share)) FILTER (period = 'baseline') AS baseline,
           max(period_rows) FILTER (period = 'recent') AS recent_size,
           max(period_rows) FILTER (period = 'baseline') AS baseline_size
    FROM shares GROUP BY ALL
)
SELECT series, coalesce(max(recent_size), 0) AS recent_rows,
       coalesce(max(baseline_size), 0) AS baseline_rows,
       round(sum((recent - baseline) * ln(recent / baseline)), 4) AS psi,
       coalesce(psi > 0.2, false) AS drifted
FROM wanted LEFT JOIN paired USING (series)
GROUP BY series
