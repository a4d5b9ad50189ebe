-- incidents with model, ordered distinct event types and hours to resolve
WITH ev AS (SELECT DISTINCT ON (id) * FROM incident_events),
agg AS (SELECT incident_id, list(event_type ORDER BY created_at, id) AS events, count(*) AS n FROM ev GROUP BY incident_id)
SELECT i.id AS incident_id, v.model_name, v.version, i.severity, i.status,
       coalesce(agg.events, []::VARCHAR[]) AS events, coalesce(agg.n, 0)::BIGINT AS n_events,
       CASE WHEN i.resolved_at IS NOT NULL
            THEN (epoch_us(i.resolved_at) - epoch_us(i.opened_at)) / 3600000000.0 END AS hours_to_resolve
FROM incidents i LEFT JOIN agg ON agg.incident_id = i.id LEFT JOIN model_versions v ON v.id = i.model_version_id
