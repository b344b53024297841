SELECT period, feature, value
FROM (SELECT period, unnest(feature_values) AS value,
             generate_subscripts(feature_values, 1) AS place
      FROM {{period_rows}})
JOIN {{model_inputs}} USING (place)
