-- Ten bins for each series and period of `observed (series, period, edges_from, value)`, over the
-- range of the period that `edges_from` names.
WITH ranges AS (
    SELECT series, period AS edges_from,
           coalesce(min(value) - if(min(value) = max(value), 0.5, 0), 0) AS lo,
           coalesce(max(value) + if(min(value) = max(value), 0.5, 0), 1) AS hi
    FROM observed GROUP BY ALL
), bins AS (
    SELECT series, edges_from, bin_no, lo + bin_no * ((hi - lo) / 10) AS lower_edge,
           lo + (bin_no + 1) * ((hi - lo) / 10) AS next_edge
    FROM (SELECT *, unnest(range(10))::INTEGER AS bin_no FROM ranges)
)
SELECT series, period, bin_no, lower_edge,
       count(*) FILTER ((value >= lower_edge OR bin_no = 0) AND (value < next_edge OR bin_no = 9))
           AS row_count,
       row_count / count(*) AS share, count(*) AS period_rows
FROM observed JOIN bins USING (series, edges_from)
GROUP BY series, period, bin_no, lower_edge
