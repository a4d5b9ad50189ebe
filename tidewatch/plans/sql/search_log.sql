-- first page of open incidents whose title mentions merchants, newest first
SELECT id, title, status, opened_at, row_number() OVER (ORDER BY opened_at DESC, id)::INT AS rank
FROM incidents
WHERE status IN ('OPEN', 'INVESTIGATING', 'RETRAINING') AND lower(title) LIKE '%merchant%'
ORDER BY opened_at DESC, id LIMIT 50
