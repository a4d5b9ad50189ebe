-- Two-sample KS test of each numeric feature: reference = rows before 2026-03-30, current = the rest.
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
         sum(r) OVER (PARTITION BY feature) AS n, sum(c) OVER (PARTITION BY feature) AS m
  FROM cnt
),
d AS (
  SELECT f.feature, max(abs(fr - fc)) AS d, any_value(n) AS n, any_value(m) AS m
  FROM features f LEFT JOIN cdf USING (feature) GROUP BY f.feature
),
p AS (
  SELECT feature, n, m,
         CASE WHEN coalesce(n, 0) < 2 OR coalesce(m, 0) < 2 THEN 0.0 ELSE d END AS d,
         CASE WHEN coalesce(n, 0) < 2 OR coalesce(m, 0) < 2 THEN NULL
              ELSE (sqrt(n * m / (n + m)) + 0.12 + 0.11 / sqrt(n * m / (n + m))) * d END AS lam
  FROM d
),
pv AS (
  SELECT feature, d,
         CASE WHEN lam IS NULL OR lam < 0.2 THEN 1.0
              ELSE greatest(0.0, least(1.0, 2 * list_sum([(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END) * exp(-2 * k * k * lam * lam)
                                                        FOR k IN range(1, 101)]))) END AS p
  FROM p
)
SELECT feature, 'KS' AS method, round(d, 6) AS score, round(p, 6) AS p_value,
       CASE WHEN p >= 0.05 THEN 'NONE' WHEN p >= 0.01 THEN 'LOW' WHEN p >= 0.001 THEN 'MEDIUM'
            WHEN p >= 1e-5 THEN 'HIGH' ELSE 'CRITICAL' END AS severity,
       p < 0.05 AS is_drifted
FROM pv
