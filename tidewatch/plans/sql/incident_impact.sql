-- traffic of each incident's version while it was open, with missed fraud and false alarms, by segment
WITH latest AS (
WITH p AS (
  SELECT DISTINCT ON (id) * FROM predictions),
live AS (
  SELECT id, prediction_id, model_version_id,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce(confidence_score, 0.5)
              ELSE coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE, 0.5) END AS lp,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce((confidence_score >= 0.5)::INT, 0)
              ELSE coalesce(json_extract_string(output_prediction, '$.prediction')::INT, 0) END AS lpred
  FROM p WHERE route IN ('production', 'canary')),
lab AS (SELECT DISTINCT ON (id) * FROM label_feedback),
m AS (
  SELECT DISTINCT lab.id AS label_id, live.id AS prediction_row_id, live.model_version_id, lab.received_at,
         (lab.actual_label >= 0.5)::INT AS y, live.lp AS p, live.lpred AS prediction
  FROM lab JOIN live ON lab.prediction_id = live.prediction_id OR lab.prediction_id = live.id),
j AS (
  SELECT m.*, lab.actual_label, abs(y - p) AS error, prediction <> y AS is_error
  FROM m JOIN lab ON lab.id = m.label_id),
last AS (
  SELECT prediction_row_id, arg_max(j, (received_at, label_id)) AS l, count(*) AS n FROM j GROUP BY prediction_row_id)
SELECT live.id AS prediction_row_id, live.model_version_id, p.created_at, live.lp AS p, live.lpred AS prediction,
       last.l.actual_label AS actual_label, last.l.received_at AS received_at,
       coalesce(last.n, 0)::BIGINT AS n_labels, last.l.error AS error, last.l.is_error AS is_error
FROM live JOIN p ON p.id = live.id LEFT JOIN last ON last.prediction_row_id = live.id),
feat AS (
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
FROM p),
hit AS (
  SELECT i.id AS incident_id, l.*, f.*,
         CASE WHEN f.transaction_amount <= 100 THEN 'low' WHEN f.transaction_amount <= 500 THEN 'medium' ELSE 'high' END AS amount_band
  FROM incidents i JOIN latest l ON l.model_version_id = i.model_version_id AND l.created_at >= i.opened_at
       AND (i.resolved_at IS NULL OR l.created_at < i.resolved_at)
  JOIN feat f ON f.id = l.prediction_row_id),
seg AS (
  SELECT *, 'region' AS field, region AS value FROM hit UNION ALL
  SELECT *, 'device_type', device_type FROM hit UNION ALL
  SELECT *, 'merchant_category', merchant_category FROM hit UNION ALL
  SELECT *, 'amount_band', amount_band FROM hit UNION ALL
  SELECT *, 'ALL', 'ALL' FROM hit),
counted AS (
  SELECT incident_id, field, value, count(*) AS predictions, count(actual_label) AS labelled,
         count(*) FILTER (WHERE actual_label >= 0.5 AND is_error) AS missed_fraud,
         count(*) FILTER (WHERE actual_label < 0.5 AND is_error) AS false_alarms,
         coalesce(sum(transaction_amount) FILTER (WHERE actual_label >= 0.5 AND is_error), 0.0) AS missed_amount
  FROM seg GROUP BY ALL
  UNION ALL SELECT id, 'ALL', 'ALL', 0, 0, 0, 0, 0.0 FROM incidents WHERE id NOT IN (SELECT incident_id FROM hit))
SELECT incident_id, field, value, predictions,
       round(predictions / nullif(max(predictions) OVER (PARTITION BY incident_id), 0), 4) AS share,
       labelled, missed_fraud, false_alarms, missed_amount
FROM counted
