-- platform activities by type and model with subtotals and a grand total
WITH a AS (
  SELECT 'prediction' AS activity, model_version_id AS mv FROM (SELECT DISTINCT ON (id) * FROM predictions)
  WHERE route IN ('production', 'canary')
  UNION ALL SELECT 'incident', model_version_id FROM incidents
  UNION ALL SELECT CASE action WHEN 'PROMOTE_MODEL' THEN 'promotion' WHEN 'ROLLBACK_MODEL' THEN 'rollback'
                               ELSE 'retrain' END, resource_id
  FROM audit_logs WHERE action IN ('PROMOTE_MODEL', 'ROLLBACK_MODEL', 'TRIGGER_RETRAINING')),
n AS (SELECT a.activity, v.model_name FROM a LEFT JOIN model_versions v ON v.id = a.mv)
SELECT CASE WHEN grouping(activity) = 1 THEN 'ALL' ELSE activity END AS activity,
       CASE WHEN grouping(model_name) = 1 THEN 'ALL' ELSE model_name END AS model_name,
       count(*)::BIGINT AS n
FROM n GROUP BY ROLLUP (activity, model_name)
