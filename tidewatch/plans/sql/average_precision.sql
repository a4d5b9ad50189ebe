-- average precision per model version, distinct scores descending, no interpolation
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
live AS (
  SELECT id, prediction_id, model_version_id,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce(confidence_score, 0.5)
              ELSE coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE, 0.5) END AS lp,
         CASE WHEN output_prediction IS NULL OR trim(output_prediction) = ''
                   OR json_keys(output_prediction::JSON) = [] THEN coalesce((confidence_score >= 0.5)::INT, 0)
              ELSE coalesce(json_extract_string(output_prediction, '$.prediction')::INT, 0) END AS pred
  FROM p WHERE route IN ('production', 'canary')),
lab AS (SELECT DISTINCT ON (id) * FROM label_feedback),
m AS (
  SELECT DISTINCT lab.id AS label_id, live.id AS pid, live.model_version_id, lab.received_at, lab.actual_label,
         live.lp, live.pred
  FROM lab JOIN live ON lab.prediction_id = live.prediction_id OR lab.prediction_id = live.id),
latest AS (
  SELECT DISTINCT ON (pid) model_version_id, (actual_label >= 0.5)::INT AS y, lp, pred
  FROM m ORDER BY pid, received_at DESC, label_id DESC),
g AS (
  SELECT model_version_id, lp, count(*) FILTER (WHERE y = 1) AS pos, count(*) AS cnt
  FROM latest WHERE pred IS NOT NULL AND lp IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_version_id ORDER BY lp DESC ROWS UNBOUNDED PRECEDING) AS pos_ge,
         sum(cnt) OVER (PARTITION BY model_version_id ORDER BY lp DESC ROWS UNBOUNDED PRECEDING) AS rows_ge,
         sum(pos) OVER (PARTITION BY model_version_id) AS P
  FROM g)
SELECT model_version_id, max(P)::BIGINT AS positives,
       round(CASE WHEN max(P) = 0 THEN 0.0 ELSE sum(pos / P * pos_ge / rows_ge) END, 6) AS average_precision
FROM r GROUP BY model_version_id
