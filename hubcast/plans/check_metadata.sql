-- Submitting models without a readable, matching metadata document.
WITH m AS (
    SELECT DISTINCT regexp_extract(file_path, '^model-output/([^/]+)/', 1) AS model
    FROM (SELECT file_path FROM model_output UNION ALL SELECT file_path FROM scenario_output)
), d AS (
    SELECT regexp_replace(file_name, '\.(yml|yaml)$', '') AS model,
           team_abbr IS NULL OR model_abbr IS NULL OR team_model_designation IS NULL AS unreadable,
           team_abbr || '-' || model_abbr AS mid
    FROM model_metadata WHERE regexp_matches(file_name, '\.(yml|yaml)$')
), p AS (
    SELECT m.model, min(CASE WHEN d.model IS NULL THEN 3 WHEN d.unreadable THEN 2 WHEN d.mid <> m.model THEN 1 ELSE 0 END) AS p
    FROM m LEFT JOIN d ON m.model = d.model WHERE m.model <> '' GROUP BY m.model
)
SELECT model, CASE p WHEN 1 THEN 'name_mismatch' WHEN 2 THEN 'unreadable' ELSE 'missing' END AS problem FROM p WHERE p > 0
