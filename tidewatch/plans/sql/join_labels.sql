-- every label matched to its live prediction by public or row id, with derived error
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
  FROM lab JOIN live ON lab.prediction_id = live.prediction_id OR lab.prediction_id = live.id)
SELECT label_id, prediction_row_id, model_version_id, received_at, y, p, prediction,
       abs(y - p) AS error, prediction <> y AS is_error
FROM m
