-- confusion matrix and rates per model version on labelled live predictions
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
live AS (
  SELECT id, prediction_id, model_version_id,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce((confidence_score >= 0.5)::INT, 0)
              ELSE coalesce(json_extract_string(output_prediction, '$.prediction')::INT, 0) END AS pred
  FROM p WHERE route IN ('production', 'canary')),
lab AS (SELECT DISTINCT ON (id) * FROM label_feedback),
m AS (
  SELECT DISTINCT lab.id AS label_id, live.id AS pid, live.model_version_id, lab.received_at, lab.actual_label, live.pred
  FROM lab JOIN live ON lab.prediction_id = live.prediction_id OR lab.prediction_id = live.id),
latest AS (
  SELECT DISTINCT ON (pid) pid, model_version_id, (actual_label >= 0.5)::INT AS y, pred
  FROM m ORDER BY pid, received_at DESC, label_id DESC),
c AS (
  SELECT model_version_id,
         count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn
  FROM latest WHERE pred IS NOT NULL GROUP BY model_version_id)
SELECT model_version_id, tp, fp, tn, fn,
       round(CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 4) AS accuracy,
       round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
       round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
       round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1
FROM c
