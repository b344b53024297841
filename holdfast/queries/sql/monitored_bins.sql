WITH observed AS MATERIALIZED (
    SELECT feature AS series, period, period AS edges_from, value
    FROM {{period_values}} SEMI JOIN {{monitored_features}} USING (feature)
)
FROM {{bin_shares}}
