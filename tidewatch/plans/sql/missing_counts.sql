-- null (or NaN for doubles) cells per column of the transaction feed
WITH flags AS (
  SELECT (txn_id IS NULL)::BIGINT AS txn_id,
         (event_time IS NULL)::BIGINT AS event_time,
         (account_id IS NULL)::BIGINT AS account_id,
         (transaction_amount IS NULL OR isnan(transaction_amount))::BIGINT AS transaction_amount,
         (transaction_hour IS NULL)::BIGINT AS transaction_hour,
         (merchant_category IS NULL)::BIGINT AS merchant_category,
         (device_type IS NULL)::BIGINT AS device_type,
         (device_age_days IS NULL OR isnan(device_age_days))::BIGINT AS device_age_days,
         (region IS NULL)::BIGINT AS region,
         (account_age_days IS NULL OR isnan(account_age_days))::BIGINT AS account_age_days,
         (transactions_last_24h IS NULL)::BIGINT AS transactions_last_24h,
         (average_transaction_amount IS NULL OR isnan(average_transaction_amount))::BIGINT AS average_transaction_amount,
         (distance_from_home IS NULL OR isnan(distance_from_home))::BIGINT AS distance_from_home,
         (international_transaction IS NULL)::BIGINT AS international_transaction,
         (failed_transactions_last_24h IS NULL)::BIGINT AS failed_transactions_last_24h,
         (is_fraud IS NULL)::BIGINT AS is_fraud
  FROM txn_records),
sums AS (SELECT sum(COLUMNS(*)) FROM flags),
long AS (UNPIVOT sums ON COLUMNS(*) INTO NAME "column" VALUE missing)
SELECT "column", missing::BIGINT AS missing,
       round(missing / (SELECT count(*) FROM txn_records), 6) AS share
FROM long
