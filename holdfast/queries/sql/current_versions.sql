SELECT * FROM stage_log
QUALIFY seq = max(seq) OVER (PARTITION BY model_name, version_no)
