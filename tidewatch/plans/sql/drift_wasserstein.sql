-- Earth mover's distance of each numeric feature scaled by the reference population deviation: reference = rows before 2026-03-30, current = the rest.
WITH long AS (
  SELECT feature, is_ref, x FROM (
    UNPIVOT (
      SELECT event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_ref,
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
features AS (
  SELECT * FROM (VALUES ('transaction_amount'), ('transaction_hour'), ('device_age_days'), ('account_age_days'),
    ('transactions_last_24h'), ('average_transaction_amount'), ('distance_from_home'),
    ('international_transaction'), ('failed_transactions_last_24h')) v(feature)
),
cnt AS (
  SELECT feature, x, count(*) FILTER (WHERE is_ref) AS r, count(*) FILTER (WHERE NOT is_ref) AS c
  FROM long GROUP BY feature, x
),
cdf AS (
  SELECT feature, x,
         sum(r) OVER (PARTITION BY feature ORDER BY x) / sum(r) OVER (PARTITION BY feature) AS fr,
         sum(c) OVER (PARTITION BY feature ORDER BY x) / sum(c) OVER (PARTITION BY feature) AS fc,
         lead(x) OVER (PARTITION BY feature ORDER BY x) - x AS gap
  FROM cnt
),
w AS (
  SELECT feature, sum(abs(fr - fc) * gap) AS w FROM cdf WHERE gap IS NOT NULL GROUP BY feature
),
sd AS (
  SELECT feature, stddev_pop(x) AS sd FROM long WHERE is_ref GROUP BY feature
),
sc AS (
  SELECT f.feature,
         CASE WHEN sd.sd > 1e-8 THEN coalesce(w.w, 0.0) / sd.sd ELSE coalesce(w.w, 0.0) END AS s
  FROM features f LEFT JOIN w USING (feature) LEFT JOIN sd USING (feature)
)
SELECT feature, 'Wasserstein' AS method, round(s, 6) AS score, 0.1 AS threshold,
       CASE WHEN s < 0.05 THEN 'NONE' WHEN s < 0.1 THEN 'LOW' WHEN s < 0.2 THEN 'MEDIUM'
            WHEN s < 0.35 THEN 'HIGH' ELSE 'CRITICAL' END AS severity,
       s >= 0.1 AS is_drifted
FROM sc
