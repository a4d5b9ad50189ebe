-- labels whose prediction id matches neither id of any live prediction
WITH live AS (SELECT id, prediction_id FROM predictions WHERE route IN ('production', 'canary')),
lab AS (SELECT DISTINCT ON (id) * FROM label_feedback)
SELECT id, prediction_id, actual_label, feedback_source, received_at
FROM lab
WHERE NOT EXISTS (SELECT 1 FROM live WHERE live.prediction_id = lab.prediction_id OR live.id = lab.prediction_id)
