-- requests, rate and interpolated p95 latency per five-minute window sliding by one minute,
-- model version and route, each logged request once
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
w AS (
  SELECT date_trunc('minute', timezone('UTC', created_at)) - INTERVAL (k) MINUTE AS window_start,
         model_version_id, route, latency_ms
  FROM p, range(0, 5) t(k))
SELECT timezone('UTC', window_start) AS window_start, model_version_id, route, count(*)::BIGINT AS requests,
       count(*) / 300.0 AS rate, quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM w GROUP BY ALL
