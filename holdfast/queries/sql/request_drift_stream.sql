WITH requested AS MATERIALIZED (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS request_date, feature, value
    FROM (SELECT request_id, unnest(features) AS value, generate_subscripts(features, 1) AS place
          FROM {{request_vectors}})
    JOIN {{monitored_features}} USING (place) JOIN scoring_requests USING (request_id)
), wanted AS MATERIALIZED (
    SELECT row_number() OVER () AS series, request_date, feature, count(*) AS request_count
    FROM requested GROUP BY request_date, feature
), observed AS MATERIALIZED (
    SELECT series, 'recent' AS period, 'baseline' AS edges_from, value
    FROM requested JOIN wanted USING (request_date, feature)
    UNION ALL
    SELECT series, period, period, value
    FROM {{period_values}} JOIN wanted USING (feature) WHERE period = 'baseline'
), shares AS {{bin_shares}}
SELECT request_date, feature, request_count, psi, drifted
FROM {{stability}} JOIN wanted USING (series)
