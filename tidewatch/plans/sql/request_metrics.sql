-- requests, rate and errors per five-minute window, method and normalised endpoint
WITH r AS (
  SELECT make_timestamptz((epoch_us(ts) // 300000000) * 300000000) AS window_start, method,
         regexp_replace(
           CASE WHEN length(split_part(path, '?', 1)) > 1 THEN regexp_replace(split_part(path, '?', 1), '/+$', '')
                ELSE split_part(path, '?', 1) END,
           '(/(?:models|incidents|canary)/)[^/]+', '\1{id}', 'g') AS endpoint,
         status_code
  FROM api_requests)
SELECT window_start, method, endpoint, count(*)::BIGINT AS requests, count(*) / 300.0 AS rate,
       count(*) FILTER (WHERE status_code >= 400)::BIGINT AS errors
FROM r GROUP BY ALL
