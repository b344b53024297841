WITH inputs AS {{snapshot_extract}}
SELECT * FROM {{category_codes}}
