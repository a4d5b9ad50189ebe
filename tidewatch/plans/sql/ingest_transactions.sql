-- valid feed rows, each distinct row once: rows with no failed check of the feature contract
WITH f AS (
  SELECT txn_id, 'transaction_amount' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE transaction_amount IS NULL OR isnan(transaction_amount)
  UNION ALL
  SELECT txn_id, 'transaction_hour' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE transaction_hour IS NULL
  UNION ALL
  SELECT txn_id, 'merchant_category' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE merchant_category IS NULL
  UNION ALL
  SELECT txn_id, 'device_type' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE device_type IS NULL
  UNION ALL
  SELECT txn_id, 'device_age_days' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE device_age_days IS NULL OR isnan(device_age_days)
  UNION ALL
  SELECT txn_id, 'region' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE region IS NULL
  UNION ALL
  SELECT txn_id, 'account_age_days' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE account_age_days IS NULL OR isnan(account_age_days)
  UNION ALL
  SELECT txn_id, 'transactions_last_24h' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE transactions_last_24h IS NULL
  UNION ALL
  SELECT txn_id, 'average_transaction_amount' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE average_transaction_amount IS NULL OR isnan(average_transaction_amount)
  UNION ALL
  SELECT txn_id, 'distance_from_home' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE distance_from_home IS NULL OR isnan(distance_from_home)
  UNION ALL
  SELECT txn_id, 'international_transaction' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE international_transaction IS NULL
  UNION ALL
  SELECT txn_id, 'failed_transactions_last_24h' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE failed_transactions_last_24h IS NULL
  UNION ALL
  SELECT txn_id, 'is_fraud' AS "column", 'null' AS "check", NULL AS value FROM txn_records WHERE is_fraud IS NULL
  UNION ALL
  SELECT txn_id, 'transaction_amount', 'lower_bound', CAST(transaction_amount AS VARCHAR) FROM txn_records WHERE transaction_amount < 0 AND NOT isnan(transaction_amount)
  UNION ALL
  SELECT txn_id, 'device_age_days', 'lower_bound', CAST(device_age_days AS VARCHAR) FROM txn_records WHERE device_age_days < 0 AND NOT isnan(device_age_days)
  UNION ALL
  SELECT txn_id, 'account_age_days', 'lower_bound', CAST(account_age_days AS VARCHAR) FROM txn_records WHERE account_age_days < 0 AND NOT isnan(account_age_days)
  UNION ALL
  SELECT txn_id, 'average_transaction_amount', 'lower_bound', CAST(average_transaction_amount AS VARCHAR) FROM txn_records WHERE average_transaction_amount < 0 AND NOT isnan(average_transaction_amount)
  UNION ALL
  SELECT txn_id, 'distance_from_home', 'lower_bound', CAST(distance_from_home AS VARCHAR) FROM txn_records WHERE distance_from_home < 0 AND NOT isnan(distance_from_home)
  UNION ALL
  SELECT txn_id, 'transactions_last_24h', 'lower_bound', CAST(transactions_last_24h AS VARCHAR) FROM txn_records WHERE transactions_last_24h < 0
  UNION ALL
  SELECT txn_id, 'failed_transactions_last_24h', 'lower_bound', CAST(failed_transactions_last_24h AS VARCHAR) FROM txn_records WHERE failed_transactions_last_24h < 0
  UNION ALL
  SELECT txn_id, 'transaction_hour', 'range', CAST(transaction_hour AS VARCHAR) FROM txn_records WHERE transaction_hour NOT BETWEEN 0 AND 23
  UNION ALL
  SELECT txn_id, 'international_transaction', 'binary', CAST(international_transaction AS VARCHAR) FROM txn_records WHERE international_transaction NOT IN (0, 1)
  UNION ALL
  SELECT txn_id, 'is_fraud', 'binary', CAST(is_fraud AS VARCHAR) FROM txn_records WHERE is_fraud NOT IN (0, 1)
  UNION ALL
  SELECT txn_id, 'merchant_category', 'allowed_set', merchant_category FROM txn_records WHERE merchant_category NOT IN ('retail', 'electronics', 'travel', 'food', 'online', 'luxury', 'entertainment', 'utilities', 'crypto_exchange', 'p2p_gambling', 'high_tier_giftcards')
  UNION ALL
  SELECT txn_id, 'device_type', 'allowed_set', device_type FROM txn_records WHERE device_type NOT IN ('mobile_ios', 'mobile_android', 'desktop_mac', 'desktop_windows', 'tablet', 'unknown')
  UNION ALL
  SELECT txn_id, 'region', 'allowed_set', region FROM txn_records WHERE region NOT IN ('north_america', 'europe', 'asia_pacific', 'latin_america', 'middle_east', 'africa', 'offshore_island', 'metaverse_virtual', 'unknown_proxy_region')
)
SELECT DISTINCT * FROM txn_records t
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.txn_id = t.txn_id)
