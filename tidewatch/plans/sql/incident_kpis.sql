-- incident totals and mean time to recovery
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE status IN ('OPEN', 'INVESTIGATING', 'RETRAINING'))::BIGINT AS open,
       count(*) FILTER (WHERE severity = 'CRITICAL' AND status <> 'RESOLVED')::BIGINT AS critical_unresolved,
       avg(epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0 AS mttr_hours
FROM incidents
