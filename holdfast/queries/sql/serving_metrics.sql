WITH calls AS MATERIALIZED {{calls}}
SELECT 'requests' AS metric, status AS label, count(*)::DOUBLE AS metric_value
FROM calls GROUP BY ALL
UNION ALL
SELECT 'probability_bucket', label, (SELECT count(*) FROM calls WHERE probability <= label::DOUBLE)
FROM unnest(['0.1', '0.2', '0.3', '0.4', '0.5', '0.6', '0.7', '0.8', '0.9', '1.0', '+Inf'])
    AS b (label)
UNION ALL
SELECT 'latency_bucket', label, (SELECT count(*) FROM calls WHERE latency / 1000 <= label::DOUBLE)
FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '+Inf']) AS b (label)
UNION ALL
SELECT unnest(['probability_sum', 'probability_count', 'latency_sum', 'latency_count',
               'high_risk']),
       'total',
       unnest([coalesce(sum(probability), 0), count(probability), coalesce(sum(latency / 1000), 0),
               count(latency), count(*) FILTER (probability > 0.7)])
FROM calls
