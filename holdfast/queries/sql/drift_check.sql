WITH shares AS {{monitored_bins}},
wanted AS (SELECT feature AS series FROM {{monitored_features}})
SELECT series AS feature, * EXCLUDE (series) FROM {{stability}}
