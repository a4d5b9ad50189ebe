-- each live prediction with its latest label, label count and error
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
FROM live JOIN p ON p.id = live.id LEFT JOIN last ON last.prediction_row_id = live.id
