-- predictions per fraud-probability band and model version, zero bands included
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
c AS (
  SELECT model_version_id,
         coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE, confidence_score) AS pr
  FROM p),
b AS (SELECT model_version_id, least(greatest(floor(pr * 5), 0), 4)::INT AS band FROM c WHERE pr IS NOT NULL),
spine AS (SELECT DISTINCT model_version_id, unnest([0, 1, 2, 3, 4]) AS band FROM b)
SELECT spine.model_version_id, spine.band, count(b.band)::BIGINT AS n
FROM spine LEFT JOIN b USING (model_version_id, band) GROUP BY ALL
