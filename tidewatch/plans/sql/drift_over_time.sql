-- daily PSI of each numeric feature against the fixed reference bins, with a trend flag
WITH long AS (
  SELECT feature, is_ref, day, x FROM (
    UNPIVOT (
      SELECT event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_ref,
             CAST(timezone('UTC', event_time) AS DATE) AS day,
             CAST(transaction_amount AS DOUBLE) AS transaction_amount,
             CAST(transaction_hour AS DOUBLE) AS transaction_hour,
             CAST(device_age_days AS DOUBLE) AS device_age_days,
             CAST(account_age_days AS DOUBLE) AS account_age_days,
             CAST(transactions_last_24h AS DOUBLE) AS transactions_last_24h,
             CAST(average_transaction_amount AS DOUBLE) AS average_transaction_amount,
             CAST(distance_from_home AS DOUBLE) AS distance_from_home,
             CAST(international_transaction AS DOUBLE) AS international_transaction,
             CAST(failed_transactions_last_24h AS DOUBLE) AS failed_transactions_last_24h
      FROM txn_records)
    ON transaction_amount, transaction_hour, device_age_days, account_age_days, transactions_last_24h,
       average_transaction_amount, distance_from_home, international_transaction, failed_transactions_last_24h
    INTO NAME feature VALUE x)
  WHERE NOT isnan(x)
),
q AS (
  SELECT feature,
         list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e,
         min(x) AS lo, max(x) AS hi
  FROM long WHERE is_ref GROUP BY feature
),
edges AS (
  SELECT feature, CASE WHEN len(e) = 1 THEN [lo + i * ((hi + 1e-5 - lo) / 10.0) FOR i IN range(11)] ELSE e END AS e
  FROM q
),
inner_edges AS (SELECT feature, len(e) - 1 AS nbins, e[2:len(e) - 1] AS inner_e FROM edges),
binned AS (
  SELECT l.feature, l.is_ref, l.day, len(list_filter(i.inner_e, lambda v: v <= l.x)) AS bin
  FROM long l JOIN inner_edges i USING (feature)
),
ref AS (
  SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS rs FROM binned WHERE is_ref GROUP BY feature, bin
),
days AS (
  SELECT feature, day, count(*) AS n FROM binned
  WHERE NOT is_ref AND day BETWEEN DATE '2026-03-30' AND DATE '2026-04-26'
  GROUP BY feature, day HAVING count(*) >= 500
),
cur AS (
  SELECT b.feature, b.day, b.bin, count(*) / any_value(d.n) AS cs
  FROM binned b JOIN days d USING (feature, day) WHERE NOT b.is_ref GROUP BY b.feature, b.day, b.bin
),
spine AS (SELECT d.feature, d.day, d.n, unnest(range(i.nbins)) AS bin FROM days d JOIN inner_edges i USING (feature)),
sc AS (
  SELECT s.feature, s.day, any_value(s.n) AS n,
         sum((coalesce(c.cs, 1e-4) - coalesce(r.rs, 1e-4)) * ln(coalesce(c.cs, 1e-4) / coalesce(r.rs, 1e-4))) AS s
  FROM spine s LEFT JOIN ref r USING (feature, bin) LEFT JOIN cur c USING (feature, day, bin)
  GROUP BY s.feature, s.day
)
SELECT day, feature, n::BIGINT AS rows, round(s, 6) AS score,
       CASE WHEN s < 0.1 THEN 'NONE' WHEN s < 0.2 THEN 'LOW' WHEN s < 0.3 THEN 'MEDIUM'
            WHEN s < 0.5 THEN 'HIGH' ELSE 'CRITICAL' END AS severity,
       CASE WHEN lag(s) OVER w IS NULL THEN 'stable' WHEN s > lag(s) OVER w + 0.01 THEN 'up'
            WHEN s < lag(s) OVER w - 0.01 THEN 'down' ELSE 'stable' END AS trend
FROM sc WINDOW w AS (PARTITION BY feature ORDER BY day)
