WITH feature_rows AS {{clean_snapshots}}
SELECT * FROM {{vectors}}
