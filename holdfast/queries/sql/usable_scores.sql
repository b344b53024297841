SELECT * FROM holdout_scores WHERE score IS NOT NULL AND churned IN (0, 1)
