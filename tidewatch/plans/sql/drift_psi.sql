-- PSI of each numeric feature: reference = rows before 2026-03-30, current = the rest.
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
q AS (
  SELECT feature,
         list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e,
         min(x) AS lo, max(x) AS hi
  FROM long WHERE is_ref GROUP BY feature
),
edges AS (
  SELECT feature,
         CASE WHEN len(e) = 1 THEN [lo + i * ((hi + 1e-5 - lo) / 10.0) FOR i IN range(11)] ELSE e END AS e
  FROM q
),
inner_edges AS (
  SELECT feature, len(e) - 1 AS nbins, e[2:len(e) - 1] AS inner_e FROM edges
),
binned AS (
  SELECT l.feature, l.is_ref, len(list_filter(i.inner_e, lambda v: v <= l.x)) AS bin
  FROM long l JOIN inner_edges i USING (feature)
),
totals AS (
  SELECT f.feature, count(*) FILTER (WHERE b.is_ref) AS nr, count(*) FILTER (WHERE NOT b.is_ref) AS nc
  FROM features f LEFT JOIN binned b USING (feature) GROUP BY f.feature
),
spine AS (
  SELECT feature, unnest(range(nbins)) AS bin FROM inner_edges
),
counts AS (
  SELECT feature, bin, count(*) FILTER (WHERE is_ref) AS r, count(*) FILTER (WHERE NOT is_ref) AS c
  FROM binned GROUP BY feature, bin
),
shares AS (
  SELECT s.feature,
         CASE WHEN coalesce(k.r, 0) = 0 THEN 1e-4 ELSE k.r / t.nr END AS rs,
         CASE WHEN coalesce(k.c, 0) = 0 THEN 1e-4 ELSE k.c / t.nc END AS cs
  FROM spine s JOIN totals t USING (feature) LEFT JOIN counts k USING (feature, bin)
),
scores AS (
  SELECT t.feature,
         CASE WHEN t.nr = 0 OR t.nc = 0 THEN 0.0
              ELSE (SELECT sum((cs - rs) * ln(cs / rs)) FROM shares s WHERE s.feature = t.feature) END AS s
  FROM totals t
)
SELECT feature, 'PSI' AS method, round(coalesce(s, 0.0), 6) AS score, 0.1 AS threshold,
       CASE WHEN coalesce(s, 0.0) < 0.1 THEN 'NONE' WHEN s < 0.2 THEN 'LOW' WHEN s < 0.3 THEN 'MEDIUM'
            WHEN s < 0.5 THEN 'HIGH' ELSE 'CRITICAL' END AS severity,
       coalesce(s, 0.0) >= 0.1 AS is_drifted
FROM scores
