-- Sorted member models for every target x location x horizon cell of the member rows.
WITH newest AS (
    SELECT file_path, max(submitted_at) AS ts FROM model_output GROUP BY file_path
), cur AS (
    SELECT DISTINCT m.* FROM model_output m JOIN newest n ON m.file_path = n.file_path AND m.submitted_at = n.ts
), elig AS (
    SELECT * FROM cur WHERE model_id IN (
        SELECT team_abbr || '-' || model_abbr FROM model_metadata
        WHERE lower(trim(team_model_designation)) IN ('primary', 'secondary'))
), lat AS (
    SELECT * FROM elig WHERE origin_date = (SELECT max(origin_date) FROM elig)
), ok AS (
    SELECT model_id, location FROM lat GROUP BY ALL
    HAVING bool_and(coalesce(value <= 30000 AND NOT isnan(value), false))
), mem AS (
    SELECT l.*, TRY_CAST(trim(output_type_id) AS DOUBLE) AS level FROM lat l
    JOIN ok ON l.model_id = ok.model_id AND l.location IS NOT DISTINCT FROM ok.location
), cells AS (
    SELECT DISTINCT target, location, horizon, model_id FROM mem
), grid AS (
    SELECT t.target, l.location, h.horizon
    FROM (SELECT DISTINCT target FROM cells) t, (SELECT DISTINCT location FROM cells) l, (SELECT DISTINCT horizon FROM cells) h
)
SELECT g.target, g.location, g.horizon,
       coalesce(list_sort(list(c.model_id) FILTER (WHERE c.model_id IS NOT NULL)), []::VARCHAR[]) AS models
FROM grid g LEFT JOIN cells c ON g.target IS NOT DISTINCT FROM c.target
    AND g.location IS NOT DISTINCT FROM c.location AND g.horizon IS NOT DISTINCT FROM c.horizon
GROUP BY g.target, g.location, g.horizon
