-- agreement of candidate and production decisions on shadow pairs, per candidate version
WITH pairs AS (
WITH p AS (SELECT DISTINCT ON (id) * FROM predictions),
c AS (
  SELECT id, prediction_id, model_version_id, route, latency_ms,
         coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE, confidence_score) AS pr,
         coalesce(json_extract_string(output_prediction, '$.prediction')::INT,
                  (coalesce(json_extract_string(output_prediction, '$.fraud_probability')::DOUBLE,
                            confidence_score) >= 0.5)::INT) AS pred
  FROM p),
prod AS (SELECT DISTINCT ON (prediction_id) * FROM c WHERE route = 'production' ORDER BY prediction_id, id)
SELECT s.prediction_id, prod.model_version_id AS production_version_id, s.model_version_id AS candidate_version_id,
       prod.pr AS production_p, s.pr AS candidate_p, prod.pred AS production_prediction, s.pred AS candidate_prediction,
       prod.latency_ms AS production_latency_ms, s.latency_ms AS candidate_latency_ms
FROM c s JOIN prod USING (prediction_id) WHERE s.route = 'shadow'
)
SELECT candidate_version_id, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE candidate_prediction = production_prediction)::BIGINT AS agree,
       count(*) FILTER (WHERE candidate_prediction <> production_prediction)::BIGINT AS disagree,
       round(count(*) FILTER (WHERE candidate_prediction = production_prediction) / count(*), 4) AS agreement_rate,
       round(count(*) FILTER (WHERE candidate_prediction <> production_prediction) / count(*), 4) AS disagreement_rate,
       round(avg(abs(candidate_p - production_p)), 4) AS mean_abs_gap
FROM pairs WHERE candidate_prediction IS NOT NULL AND production_prediction IS NOT NULL
GROUP BY candidate_version_id
