-- alerts: breaches of enabled rules grouped while at most the cooldown apart
WITH s AS (
  SELECT deployment_id, make_timestamptz((epoch_us("timestamp") // 60000000) * 60000000) AS minute,
         sum(request_count) AS request_count, sum(error_count) AS error_count, max(latency_p95_ms) AS latency_p95_ms
  FROM deployment_metrics GROUP BY ALL),
long AS (
  SELECT deployment_id, minute, 'request_count' AS metric_name, request_count::DOUBLE AS value FROM s
  UNION ALL SELECT deployment_id, minute, 'error_count', error_count::DOUBLE FROM s
  UNION ALL SELECT deployment_id, minute, 'latency_p95_ms', latency_p95_ms FROM s
  UNION ALL SELECT deployment_id, minute, 'error_rate',
                   CASE WHEN request_count = 0 THEN NULL ELSE error_count / request_count END FROM s),
b AS (
  SELECT r.id AS rule_id, l.deployment_id, l.minute, l.value, r.operator, r.cooldown_minutes
  FROM long l JOIN alert_rules r ON r.metric_name = l.metric_name
  WHERE r.enabled AND l.value IS NOT NULL
    AND ((r.operator = '>' AND l.value > r.threshold) OR (r.operator = '<' AND l.value < r.threshold))),
g AS (
  SELECT *, CASE WHEN lag(minute) OVER w IS NULL
                   OR epoch_us(minute) - epoch_us(lag(minute) OVER w) > cooldown_minutes * 60000000 THEN 1 ELSE 0 END AS brk
  FROM b WINDOW w AS (PARTITION BY rule_id, deployment_id ORDER BY minute)),
k AS (SELECT *, sum(brk) OVER (PARTITION BY rule_id, deployment_id ORDER BY minute) AS session FROM g)
SELECT rule_id::BIGINT AS rule_id, deployment_id, min(minute) AS first_at, max(minute) AS last_at,
       count(*)::BIGINT AS breaches, CASE WHEN any_value(operator) = '<' THEN min(value) ELSE max(value) END AS worst
FROM k GROUP BY rule_id, deployment_id, session
