-- volume, interpolated p95 latency and mean probability per version and route
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions)
SELECT model_version_id, route, count(*)::BIGINT AS requests,
       round(quantile_cont(latency_ms, 0.95) FILTER (WHERE latency_ms IS NOT NULL AND NOT isnan(latency_ms)), 2)
         AS p95_latency_ms,
       round(avg(coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE, confidence_score)), 4)
         AS mean_p
FROM p GROUP BY ALL
