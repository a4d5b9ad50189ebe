-- change of sample deviation and mean of each numeric feature after the drift date
WITH t AS (
  SELECT event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_ref,
         transaction_amount::DOUBLE AS transaction_amount, transaction_hour::DOUBLE AS transaction_hour,
         device_age_days::DOUBLE AS device_age_days, account_age_days::DOUBLE AS account_age_days,
         transactions_last_24h::DOUBLE AS transactions_last_24h,
         average_transaction_amount::DOUBLE AS average_transaction_amount,
         distance_from_home::DOUBLE AS distance_from_home,
         international_transaction::DOUBLE AS international_transaction,
         failed_transactions_last_24h::DOUBLE AS failed_transactions_last_24h
  FROM txn_records),
long AS (UNPIVOT t ON COLUMNS(* EXCLUDE (is_ref)) INTO NAME feature VALUE v),
s AS (
  SELECT feature,
         stddev_samp(v) FILTER (WHERE is_ref) AS sr, avg(v) FILTER (WHERE is_ref) AS mr,
         count(v) FILTER (WHERE is_ref) AS nr,
         stddev_samp(v) FILTER (WHERE NOT is_ref) AS sc, avg(v) FILTER (WHERE NOT is_ref) AS mc,
         count(v) FILTER (WHERE NOT is_ref) AS nc
  FROM long WHERE NOT isnan(v) GROUP BY feature)
SELECT feature, CASE WHEN nr >= 2 AND nc >= 2 THEN abs(sc - sr) END AS std_change,
       CASE WHEN nr >= 2 AND nc >= 2 THEN abs(mc - mr) END AS mean_change
FROM s
