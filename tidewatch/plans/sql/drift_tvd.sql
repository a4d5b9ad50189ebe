-- total variation distance of categorical value shares, current against reference
WITH long AS (
  SELECT event_time < TIMESTAMPTZ '2026-03-30 00:00:00+00' AS is_ref, f.feature, f.value
  FROM txn_records, LATERAL (VALUES ('merchant_category', merchant_category), ('device_type', device_type),
                                    ('region', region)) f(feature, value)
  WHERE f.value IS NOT NULL),
counts AS (
  SELECT feature, value, count(*) FILTER (WHERE is_ref) AS r, count(*) FILTER (WHERE NOT is_ref) AS c
  FROM long GROUP BY ALL),
tot AS (SELECT feature, sum(r) AS nr, sum(c) AS nc FROM counts GROUP BY feature),
feats AS (SELECT * FROM (VALUES ('merchant_category'), ('device_type'), ('region')) f(feature)),
score AS (
  SELECT feature, CASE WHEN nr = 0 OR nc = 0 THEN 0.0 ELSE 0.5 * sum(abs(r / nr - c / nc)) END AS s
  FROM counts JOIN tot USING (feature) GROUP BY feature, nr, nc)
SELECT feats.feature, 'DistributionDifference' AS method, round(coalesce(s, 0.0), 6) AS score, 0.1 AS threshold,
       CASE WHEN coalesce(s, 0) < 0.05 THEN 'NONE' WHEN s < 0.1 THEN 'LOW' WHEN s < 0.2 THEN 'MEDIUM'
            WHEN s < 0.35 THEN 'HIGH' ELSE 'CRITICAL' END AS severity,
       coalesce(s, 0) >= 0.1 AS is_drifted
FROM feats LEFT JOIN score USING (feature)
