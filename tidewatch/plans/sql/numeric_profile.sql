-- range, mean and sample deviation of the numeric feed columns, NULL and NaN ignored
WITH t AS (
  SELECT transaction_amount::DOUBLE AS transaction_amount, transaction_hour::DOUBLE AS transaction_hour,
         device_age_days::DOUBLE AS device_age_days, account_age_days::DOUBLE AS account_age_days,
         transactions_last_24h::DOUBLE AS transactions_last_24h,
         average_transaction_amount::DOUBLE AS average_transaction_amount,
         distance_from_home::DOUBLE AS distance_from_home,
         international_transaction::DOUBLE AS international_transaction,
         failed_transactions_last_24h::DOUBLE AS failed_transactions_last_24h, is_fraud::DOUBLE AS is_fraud
  FROM txn_records),
long AS (UNPIVOT t ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", count(v)::BIGINT AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std
FROM long WHERE NOT isnan(v)
GROUP BY "column"
