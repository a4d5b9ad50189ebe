-- reference and current transaction amounts over fixed bins, empty bins included
WITH v AS (
  SELECT transaction_amount AS x, event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_ref
  FROM txn_records WHERE transaction_amount IS NOT NULL AND NOT isnan(transaction_amount)),
b AS (
  SELECT CASE WHEN x < 50 THEN 0 WHEN x < 100 THEN 1 WHEN x < 200 THEN 2 WHEN x < 500 THEN 3
              WHEN x < 1000 THEN 4 ELSE 5 END AS bin, is_ref FROM v),
spine AS (SELECT * FROM (VALUES (0, 0.0), (1, 50.0), (2, 100.0), (3, 200.0), (4, 500.0), (5, 1000.0)) s(bin, lower))
SELECT spine.bin::INT AS bin, spine.lower::DOUBLE AS lower,
       count(*) FILTER (WHERE b.is_ref)::BIGINT AS ref_count,
       count(*) FILTER (WHERE NOT b.is_ref)::BIGINT AS cur_count
FROM spine LEFT JOIN b ON b.bin = spine.bin GROUP BY spine.bin, spine.lower
