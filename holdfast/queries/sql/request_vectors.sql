WITH feature_rows AS {{serving_features}}
SELECT * FROM {{vectors}}
