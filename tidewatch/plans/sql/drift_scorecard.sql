-- every numeric drift score, both means and the missing count per feature
WITH psi AS (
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
),
ks AS (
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
),
js AS (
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
),
ws AS (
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
),
base AS (
    -- nulls become NaN here so that both count as missing
    SELECT event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_ref,
           coalesce(CAST(transaction_amount AS DOUBLE), 'NaN'::DOUBLE) AS transaction_amount, coalesce(CAST(transaction_hour AS DOUBLE), 'NaN'::DOUBLE) AS transaction_hour,
           coalesce(CAST(device_age_days AS DOUBLE), 'NaN'::DOUBLE) AS device_age_days, coalesce(CAST(account_age_days AS DOUBLE), 'NaN'::DOUBLE) AS account_age_days,
           coalesce(CAST(transactions_last_24h AS DOUBLE), 'NaN'::DOUBLE) AS transactions_last_24h,
           coalesce(CAST(average_transaction_amount AS DOUBLE), 'NaN'::DOUBLE) AS average_transaction_amount,
           coalesce(CAST(distance_from_home AS DOUBLE), 'NaN'::DOUBLE) AS distance_from_home,
           coalesce(CAST(international_transaction AS DOUBLE), 'NaN'::DOUBLE) AS international_transaction,
           coalesce(CAST(failed_transactions_last_24h AS DOUBLE), 'NaN'::DOUBLE) AS failed_transactions_last_24h
    FROM txn_records),
raw AS (
  UNPIVOT base
  ON transaction_amount, transaction_hour, device_age_days, account_age_days, transactions_last_24h,
     average_transaction_amount, distance_from_home, international_transaction, failed_transactions_last_24h
  INTO NAME feature VALUE x),
m AS (
  SELECT feature,
         avg(x) FILTER (WHERE is_ref AND NOT isnan(x)) AS ref_mean,
         avg(x) FILTER (WHERE NOT is_ref AND NOT isnan(x)) AS cur_mean,
         count(*) FILTER (WHERE isnan(x))::BIGINT AS missing
  FROM raw GROUP BY feature)
SELECT psi.feature, psi.score AS psi, ks.score AS ks, ks.p_value AS ks_p, js.score AS js, ws.score AS wasserstein,
       m.ref_mean, m.cur_mean, m.missing
FROM psi JOIN ks USING (feature) JOIN js USING (feature) JOIN ws USING (feature) JOIN m USING (feature)
