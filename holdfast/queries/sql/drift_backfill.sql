WITH wanted AS MATERIALIZED (
    SELECT row_number() OVER () AS series, *
    FROM (SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01 02:00',
                                           TIMESTAMP '2024-04-30 02:00', INTERVAL 1 DAY)) AS as_of
          FROM {{monitored_features}})
), seen AS MATERIALIZED (
    SELECT series, event_timestamp, as_of - INTERVAL 7 DAY AS boundary,
           feature_values[place] AS value
    FROM wanted JOIN {{feature_vectors}}
      ON ingested_at <= as_of AND event_timestamp >= as_of - INTERVAL 37 DAY
), observed AS MATERIALIZED (
    SELECT series, 'recent' AS period, period AS edges_from, value
    FROM seen WHERE event_timestamp >= boundary
    UNION ALL
    SELECT series, 'baseline', 'baseline', value FROM seen WHERE event_timestamp <= boundary
), shares AS {{bin_shares}}
SELECT as_of::DATE AS check_date, feature, recent_rows, baseline_rows, psi, drifted
FROM {{stability}} JOIN wanted USING (series)
