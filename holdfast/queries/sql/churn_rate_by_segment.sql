SELECT dimension, segment, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (churned = 1) AS churned_rows, avg(churned) AS churn_rate,
       avg(monthly_charges) AS mean_monthly_charges
FROM {{segment_rows}}
GROUP BY ALL
