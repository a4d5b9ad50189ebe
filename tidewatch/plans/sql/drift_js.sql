-- Jensen-Shannon divergence of each numeric feature over 20 equal-width bins of the pooled range: reference = rows before 2026-03-30, current = the rest.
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
rng AS (
  SELECT feature, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature
),
binned AS (
  SELECT l.feature, l.is_ref,
         CASE WHEN g.hi = g.lo THEN 0
              ELSE len(list_filter([g.lo + i * ((g.hi - g.lo) / 20.0) FOR i IN range(1, 20)], lambda e: e <= l.x)) END AS bin
  FROM long l JOIN rng g USING (feature)
),
tot AS (
  SELECT feature, count(*) FILTER (WHERE is_ref) AS nr, count(*) FILTER (WHERE NOT is_ref) AS nc FROM long GROUP BY feature
),
sh AS (
  SELECT b.feature, b.bin,
         count(*) FILTER (WHERE b.is_ref) / any_value(t.nr) AS p,
         count(*) FILTER (WHERE NOT b.is_ref) / any_value(t.nc) AS q
  FROM binned b JOIN tot t USING (feature) GROUP BY b.feature, b.bin
),
terms AS (
  SELECT feature,
         0.5 * (CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
       + 0.5 * (CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END) AS t
  FROM sh
),
sc AS (
  SELECT f.feature, coalesce(sum(t), 0.0) AS s FROM features f LEFT JOIN terms USING (feature) GROUP BY f.feature
)
SELECT feature, 'Jensen-Shannon' AS method, round(s, 6) AS score, 0.1 AS threshold,
       CASE WHEN s < 0.05 THEN 'NONE' WHEN s < 0.1 THEN 'LOW' WHEN s < 0.2 THEN 'MEDIUM'
            WHEN s < 0.35 THEN 'HIGH' ELSE 'CRITICAL' END AS severity,
       s >= 0.1 AS is_drifted
FROM sc
