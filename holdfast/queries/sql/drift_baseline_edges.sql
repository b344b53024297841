WITH observed AS MATERIALIZED (
    SELECT feature AS series, period, 'baseline' AS edges_from, value FROM {{period_values}}
), shares AS {{bin_shares}},
wanted AS (SELECT feature AS series FROM {{model_inputs}})
SELECT series AS feature, psi, drifted FROM {{stability}}
