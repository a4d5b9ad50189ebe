-- size, label balance and schema fingerprint of the transaction feed
WITH cols AS (
  SELECT column_name || ':' || CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                                              WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                                              WHEN 'BOOLEAN' THEN 'boolean' ELSE 'timestamp' END AS s,
         column_name
  FROM information_schema.columns WHERE table_name = 'txn_records'),
h AS (
  SELECT md5(string_agg(s, ',' ORDER BY s)) AS schema_hash,
         count(*) FILTER (WHERE column_name NOT IN ('is_fraud', 'txn_id', 'event_time', 'account_id'))::BIGINT AS features
  FROM cols),
c AS (
  SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS positives FROM txn_records)
SELECT rows, features, positives, round(100.0 * positives / rows, 4) AS positive_pct, schema_hash FROM c, h
