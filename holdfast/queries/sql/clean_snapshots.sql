-- The feature table's rows, with every payload field and signal.
SELECT * FROM {{scorable_snapshots}} WHERE churned IS NOT NULL
