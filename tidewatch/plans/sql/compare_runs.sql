-- long table of metrics per model version, marking the best version on each metric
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
    SELECT DISTINCT ON (pid) pid, model_version_id, created_at, (actual_label >= 0.5)::INT AS y, lp, pred
    FROM m ORDER BY pid, received_at DESC, label_id DESC)
  WHERE pred IS NOT NULL),
conf AS (
  SELECT model_version_id,
         count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
         count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn
  FROM latest GROUP BY model_version_id),
cls AS (
  SELECT model_version_id, tp + fp + tn + fn AS rows,
         round(CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END, 4) AS accuracy,
         round(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, 4) AS precision,
         round(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END, 4) AS recall,
         round(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, 4) AS f1
  FROM conf),
sg AS (
  SELECT model_version_id, lp, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg, count(*) AS cnt
  FROM latest WHERE lp IS NOT NULL GROUP BY ALL),
sr AS (
  SELECT *, sum(neg) OVER (PARTITION BY model_version_id ORDER BY lp ROWS UNBOUNDED PRECEDING) - neg AS below,
         sum(pos) OVER (PARTITION BY model_version_id ORDER BY lp DESC ROWS UNBOUNDED PRECEDING) AS pos_ge,
         sum(cnt) OVER (PARTITION BY model_version_id ORDER BY lp DESC ROWS UNBOUNDED PRECEDING) AS rows_ge,
         sum(pos) OVER (PARTITION BY model_version_id) AS P, sum(neg) OVER (PARTITION BY model_version_id) AS N
  FROM sg),
rank_metrics AS (
  SELECT model_version_id,
         round(CASE WHEN max(P) = 0 OR max(N) = 0 THEN 0.5 ELSE sum(pos * (below + neg / 2.0)) / (max(P) * max(N)) END, 4) AS roc_auc,
         round(CASE WHEN max(P) = 0 THEN 0.0 ELSE sum(pos / P * pos_ge / rows_ge) END, 4) AS average_precision
  FROM sr GROUP BY model_version_id),
allm AS (SELECT * FROM cls LEFT JOIN rank_metrics USING (model_version_id)),
long AS (
  UNPIVOT (SELECT model_version_id, accuracy, precision, recall, f1, roc_auc, average_precision FROM allm)
  ON accuracy, precision, recall, f1, roc_auc, average_precision INTO NAME metric VALUE value)
SELECT model_version_id, metric, value, value = max(value) OVER (PARTITION BY metric) AS is_best FROM long
