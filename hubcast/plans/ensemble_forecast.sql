-- Ensemble: median of eligible members' values per task and numeric level at the latest origin.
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
)
SELECT origin_date, target, horizon, target_end_date, location, output_type,
       CASE WHEN level IS NOT NULL THEN printf('%.3f', level) END AS output_type_id, median(value) AS value
FROM mem GROUP BY origin_date, target, horizon, target_end_date, location, output_type, level
