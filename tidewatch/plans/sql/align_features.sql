-- the twelve model features of every logged payload, with the amount alias and per-row defaults
WITH p AS (SELECT DISTINCT ON (id) id, CASE WHEN json_valid(input_features) THEN input_features END AS j FROM predictions)
SELECT id,
       coalesce(TRY_CAST(json_extract_string(j, '$.transaction_amount') AS DOUBLE),
                CASE WHEN json_extract(j, '$.transaction_amount') IS NULL
                     THEN TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) END, 0.0) AS transaction_amount,
       coalesce(TRY_CAST(json_extract_string(j, '$.transaction_hour') AS DOUBLE), 0.0) AS transaction_hour,
       coalesce(json_extract_string(j, '$.merchant_category'), 'unknown') AS merchant_category,
       coalesce(json_extract_string(j, '$.device_type'), 'unknown') AS device_type,
       coalesce(TRY_CAST(json_extract_string(j, '$.device_age_days') AS DOUBLE), 0.0) AS device_age_days,
       coalesce(json_extract_string(j, '$.region'), 'unknown') AS region,
       coalesce(TRY_CAST(json_extract_string(j, '$.account_age_days') AS DOUBLE), 0.0) AS account_age_days,
       coalesce(TRY_CAST(json_extract_string(j, '$.transactions_last_24h') AS DOUBLE), 0.0) AS transactions_last_24h,
       coalesce(TRY_CAST(json_extract_string(j, '$.average_transaction_amount') AS DOUBLE), 0.0) AS average_transaction_amount,
       coalesce(TRY_CAST(json_extract_string(j, '$.distance_from_home') AS DOUBLE), 0.0) AS distance_from_home,
       coalesce(TRY_CAST(json_extract_string(j, '$.international_transaction') AS DOUBLE), 0.0) AS international_transaction,
       coalesce(TRY_CAST(json_extract_string(j, '$.failed_transactions_last_24h') AS DOUBLE), 0.0) AS failed_transactions_last_24h
FROM p
