-- cumulative latency buckets per normalised endpoint and the bucket-interpolated 95th percentile
WITH r AS (
  SELECT regexp_replace(
           CASE WHEN length(split_part(path, '?', 1)) > 1 THEN regexp_replace(split_part(path, '?', 1), '/+$', '')
                ELSE split_part(path, '?', 1) END,
           '(/(?:models|incidents|canary)/)[^/]+', '\1{id}', 'g') AS endpoint, duration_ms
  FROM api_requests),
b AS (SELECT * FROM (VALUES (1, 5.0), (2, 10.0), (3, 25.0), (4, 50.0), (5, 100.0), (6, 250.0), (7, 500.0),
                            (8, 1000.0), (9, 2500.0), (10, 5000.0), (11, 'inf'::DOUBLE)) v(i, le)),
cum AS (
  SELECT e.endpoint, b.i, b.le, count(r.duration_ms) FILTER (WHERE r.duration_ms <= b.le)::BIGINT AS cumulative
  FROM (SELECT DISTINCT endpoint FROM r) e CROSS JOIN b LEFT JOIN r ON r.endpoint = e.endpoint
  GROUP BY e.endpoint, b.i, b.le),
n AS (SELECT endpoint, count(*) AS n FROM r GROUP BY endpoint),
lagged AS (
  SELECT c.*, coalesce(lag(cumulative) OVER (PARTITION BY c.endpoint ORDER BY i), 0) AS below,
         coalesce(lag(le) OVER (PARTITION BY c.endpoint ORDER BY i), 0.0) AS lo, n.n
  FROM cum c JOIN n USING (endpoint)),
q AS (
  SELECT endpoint,
         arg_min(CASE WHEN le = 'inf'::DOUBLE THEN 5000.0
                      ELSE lo + (le - lo) * (0.95 * n - below) / (cumulative - below) END, i) AS p95_ms
  FROM lagged WHERE cumulative >= 0.95 * n GROUP BY endpoint)
SELECT c.endpoint, c.le, c.cumulative, q.p95_ms FROM cum c JOIN q USING (endpoint)
