-- stored values of each categorical column, NULL included, against the allowed sets
WITH long AS (
  SELECT 'merchant_category' AS "column", merchant_category AS value FROM txn_records
  UNION ALL SELECT 'device_type', device_type FROM txn_records
  UNION ALL SELECT 'region', region FROM txn_records)
SELECT "column", value, count(*)::BIGINT AS n,
       coalesce(CASE "column"
         WHEN 'merchant_category' THEN value IN ('retail', 'electronics', 'travel', 'food', 'online', 'luxury',
              'entertainment', 'utilities', 'crypto_exchange', 'p2p_gambling', 'high_tier_giftcards')
         WHEN 'device_type' THEN value IN ('mobile_ios', 'mobile_android', 'desktop_mac', 'desktop_windows',
              'tablet', 'unknown')
         ELSE value IN ('north_america', 'europe', 'asia_pacific', 'latin_america', 'middle_east', 'africa',
              'offshore_island', 'metaverse_virtual', 'unknown_proxy_region') END, false) AS allowed
FROM long GROUP BY ALL
