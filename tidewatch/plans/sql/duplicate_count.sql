-- whole-row repeats in the feed and in the prediction log
SELECT 'txn_records' AS table_name, (SELECT count(*) FROM txn_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_records)) AS distinct_rows,
       (SELECT count(*) FROM txn_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM txn_records)) AS duplicates
UNION ALL
SELECT 'predictions', (SELECT count(*) FROM predictions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM predictions)),
       (SELECT count(*) FROM predictions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM predictions))
