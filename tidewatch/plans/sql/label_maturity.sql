-- quality of each version's weekly cohort, from the labels known after 1 to 56 days of waiting
WITH matched AS (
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
FROM m),
live AS (
  SELECT DISTINCT ON (id) id, model_version_id, created_at, date_trunc('week', created_at)::DATE AS week_start
  FROM predictions WHERE route IN ('production', 'canary')),
waits AS (SELECT unnest([1, 7, 14, 28, 56])::INT AS wait_days),
known AS (
  SELECT live.id, wait_days, arg_max(m, (received_at, label_id)) AS m
  FROM matched m JOIN live ON live.id = m.prediction_row_id, waits
  WHERE received_at <= created_at + to_hours(24 * wait_days) GROUP BY ALL),
cohorts AS (
  SELECT live.model_version_id, week_start, wait_days, count(*) AS predictions, count(m) AS labelled,
         count(*) FILTER (WHERE m.y = 1) AS positives, count(*) FILTER (WHERE m.prediction = 1) AS flagged,
         count(*) FILTER (WHERE m.y = 1 AND m.prediction = 1) AS hits
  FROM live CROSS JOIN waits LEFT JOIN known USING (id, wait_days) GROUP BY ALL)
SELECT model_version_id, week_start, wait_days, predictions, labelled, round(labelled / predictions, 4) AS label_share,
       positives, coalesce(round(hits / nullif(positives, 0), 4), 0) AS recall,
       coalesce(round(hits / nullif(flagged, 0), 4), 0) AS "precision"
FROM cohorts
WHERE week_start::TIMESTAMP + to_days(7 + wait_days) <= (SELECT max(received_at)::TIMESTAMP FROM label_feedback)
