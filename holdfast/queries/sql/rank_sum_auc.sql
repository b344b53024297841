-- The AUC of each `part` of `ranked (part, churned, score)`, from the positives' mean ranks.
SELECT part, count(*) FILTER (churned = 1) AS positives, count(*) FILTER (churned = 0) AS negatives,
       (sum(place * churned) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY part ORDER BY score)
              + (count(*) OVER (PARTITION BY part, score) - 1) / 2 AS place
    FROM ranked
)
GROUP BY part
