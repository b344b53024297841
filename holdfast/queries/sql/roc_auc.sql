WITH ranked AS (SELECT [run_id, eval_set] AS part, churned, score FROM {{usable_scores}})
SELECT part[1] AS run_id, part[2] AS eval_set, positives, negatives, auc FROM {{rank_sum_auc}}
