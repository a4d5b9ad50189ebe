-- the ten segment values whose F1 dropped most after the drift date
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
live AS (
  SELECT id, prediction_id, model_version_id, created_at,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce(confidence_score, 0.5)
              ELSE coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE, 0.5) END AS lp,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce((confidence_score >= 0.5)::INT, 0)
              ELSE coalesce(json_extract_string(output_prediction, '$.prediction')::INT, 0) END AS pred
  FROM p WHERE route IN ('production', 'canary')),
lab AS (SELECT DISTINCT ON (id) * FROM label_feedback),
m AS (
  SELECT DISTINCT lab.id AS label_id, live.id AS pid, live.model_version_id, live.created_at, lab.received_at,
         lab.actual_label, live.lp, live.pred
  FROM lab JOIN live ON lab.prediction_id = live.prediction_id OR lab.prediction_id = live.id),
latest AS (
  SELECT * FROM (
    SELECT DISTINCT ON (pid) pid, model_version_id, created_at, (actual_label >= 0.5)::INT AS y,
           CASE WHEN created_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' THEN 'reference' ELSE 'current' END AS side, lp, pred
    FROM m ORDER BY pid, received_at DESC, label_id DESC)
  WHERE pred IS NOT NULL),
feats AS (
WITH pp AS (SELECT DISTINCT ON (id) id, CASE WHEN json_valid(input_features) THEN input_features END AS j FROM predictions)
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
FROM pp
),
seg AS (
  SELECT l.side, l.y, l.pred, f.region, f.device_type, f.merchant_category,
         CASE WHEN f.transaction_amount <= 100 THEN 'low' WHEN f.transaction_amount <= 500 THEN 'medium'
              ELSE 'high' END AS amount_band
  FROM latest l JOIN feats f ON f.id = l.pid),
long AS (
  UNPIVOT seg ON region, device_type, merchant_category, amount_band INTO NAME field VALUE value),
sconf AS (
  SELECT field, value, side, count(*) AS rows,
         count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn
  FROM long GROUP BY field, value, side),
sm AS (
  SELECT field, value, side, rows,
         round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1,
         round(CASE WHEN rows = 0 THEN 0 ELSE (tp + tn) / rows END, 4) AS accuracy
  FROM sconf),
j AS (
  SELECT c.field, c.value, c.rows::BIGINT AS rows, c.f1,
         CASE WHEN coalesce(r.rows, 0) < 10 THEN 0.90 ELSE r.f1 END AS baseline_f1, c.accuracy
  FROM sm c LEFT JOIN sm r ON r.field = c.field AND r.value = c.value AND r.side = 'reference'
  WHERE c.side = 'current' AND c.rows >= 10)
SELECT field, value, rows, f1, baseline_f1, round(greatest(baseline_f1 - f1, 0.0), 4) AS "drop",
       round(1.0 - accuracy, 4) AS error_rate
FROM j ORDER BY "drop" DESC, error_rate DESC, field, value LIMIT 10
