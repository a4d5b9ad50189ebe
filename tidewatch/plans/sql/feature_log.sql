-- numeric fields of every logged request payload, one row per prediction row and field
WITH p AS (SELECT DISTINCT ON (id) id, input_features FROM predictions WHERE json_valid(input_features)),
kv AS (SELECT p.id, j.key, j.value FROM p, json_each(p.input_features) j)
SELECT id AS prediction_row_id, key AS feature_name, CAST(value AS DOUBLE) AS feature_value
FROM kv WHERE json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
