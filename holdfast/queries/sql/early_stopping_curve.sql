WITH examples AS MATERIALIZED (SELECT * FROM {{feature_examples}} WHERE churned IN (0, 1)),
staged AS (
    SELECT id, row_number() OVER so_far AS round_no, sum(leaf_value) OVER so_far AS margin
    FROM {{reached_leaves}} WINDOW so_far AS (PARTITION BY id ORDER BY tree_no)
), losses AS (
    SELECT round_no, round(favg(ln(1 + exp(if(churned = 1, -margin, margin)))), 13) AS log_loss
    FROM staged JOIN examples USING (id) GROUP BY ALL
), tracked AS (
    SELECT *, arg_min(round_no, (log_loss, round_no)) OVER (ORDER BY round_no) AS best_so_far
    FROM losses
), run AS (
    SELECT * FROM tracked
    QUALIFY round_no
        <= coalesce(min(round_no) FILTER (round_no = best_so_far + 50) OVER (), round_no)
)
SELECT round_no::INTEGER AS round_no, log_loss, round_no = max(best_so_far) OVER () AS is_best
FROM run
