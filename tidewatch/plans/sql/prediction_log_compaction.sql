-- the clean prediction table: one row per id with served probability, decision, day and model name
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
o AS (
  SELECT p.*, TRY_CAST(json_extract_string(output_prediction, '$.fraud_probability') AS DOUBLE) AS op,
         TRY_CAST(json_extract_string(output_prediction, '$.prediction') AS INT) AS opred
  FROM p)
SELECT o.id, o.prediction_id, o.model_version_id, v.model_name, o.route, o.account_id,
       coalesce(op, confidence_score) AS p,
       coalesce(opred, CASE WHEN coalesce(op, confidence_score) IS NULL THEN NULL
                            ELSE (coalesce(op, confidence_score) >= 0.5)::INT END) AS prediction,
       o.latency_ms, o.created_at, CAST(timezone('UTC', o.created_at) AS DATE) AS day
FROM o LEFT JOIN model_versions v ON v.id = o.model_version_id
